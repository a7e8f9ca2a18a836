"""Operators that prepare a text corpus for training language models.

``main_text``      main content extraction from web pages using tag-path ratios
``language_id``    language identification using error-correcting output codes
``simhash``        near-duplicate detection
``suffix_dedup``   removal of repeated byte substrings
``passage_dedup``  removal of passages that appear in an earlier document
``mixing``         source interleaving by target weight
``token_counts``   per-document token counts without full encoding
``bpe``            BPE encoding and decoding
``chat``           conversation formatting with loss masks for training
``neighbours``     nearest-neighbour search over embeddings by cosine similarity
``bm25``           keyword search
``ranked_search``  keyword search with integer scores, pruned using term-pair bounds
``spelling``       grouping of rare spelling variants under their canonical form
``queries``        queries that apply these operators to a full input table

Document operators require the ``doc_id`` and ``text`` columns. They return the input columns plus
their own output columns, overwriting any with the same name. The rest of gridloom does not depend
on this package.
"""
