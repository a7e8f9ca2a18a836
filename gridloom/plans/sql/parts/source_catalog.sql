-- Cost, CO2 factor and output range of the six sources, their place in charts and in priority.
SELECT *
FROM (VALUES ('coal', 3500, 950, 2000, 9000, 1, 5),
             ('gas', 5200, 450, 200, 2000, 2, 6),
             ('hydro', 1200, 24, 300, 1500, 3, 1),
             ('nuclear', 2800, 12, 1000, 1050, 4, 2),
             ('solar', 2200, 41, 0, NULL, 5, 3),
             ('wind', 2400, 11, 0, NULL, 6, 4))
     AS sources (energy_source, cost, factor, min_mw, max_mw, stack_position, priority)
