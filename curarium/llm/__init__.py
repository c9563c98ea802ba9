"""Operators that prepare text corpora for language model training. The rest of Curarium does not depend on them.

======================  ==========================================================================
``html_extraction``     Main content extraction from web pages, using a per-host container path
``warc``                Web archives in seekable Zstandard bundles, with random access by record id
``language_id``         Language identification with a byte-level convolutional network
``near_duplicates``     Near-duplicate clustering with HyperMinHash and exact verification
``decontamination``     Detection of benchmark passages in training text
``secret_scan``         Credential detection, using ownership to rule out widely copied examples
``packing``             Document packing into fixed-length training sequences
``personal_data``       PII detection by classifying candidate spans with boosted trees
``token_store``         Token ids stored as Parquet list columns that support selective reads
``fingerprints``        Closed-syncmer fingerprinting and shared passage detection
``token_counts``        Token counting that processes each distinct pre-token in the corpus once
``whitening``           Embedding whitening along leading components found by spectrum slicing
``hard_negatives``      Training triplets from exact inner-product search with coordinate pruning
======================  ==========================================================================

:mod:`curarium.llm.queries` applies these operators to the tables in a data directory, and
``python -m curarium.llm`` runs the resulting reports.
"""
