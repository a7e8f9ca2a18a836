"""Test lineage: models record their training dates, and results record their source model."""

import pytest

from gridloom.plans import explain, training
from gridloom.settings import DEFAULT_SETTINGS
from gridloom.sources import catalog
from gridloom.sources.workspace import open_workspace
from tests.odd_rows import day


@pytest.mark.parametrize(
    "senseless",
    [{"horizon": 0}, {"horizon": 1.5}, {"train_fraction": 0}, {"val_fraction": 0.3}],
    ids=str,
)
def test_invalid_training_settings_are_rejected(senseless):
    with pytest.raises(ValueError, match="horizon|fractions"):
        DEFAULT_SETTINGS.changed(training=senseless)
