"""cinelytics: Spark jobs for a film-and-text analytics project.

Word counts and corpus comparison, per-article tokens, concordances and lexicon
lookups; a film credit graph with export, import and traversal; typed ingestion of
delimited record files with SQL and reproducible sampling; regression, softmax and
convolutional models trained data-parallel; word-vector statistics and analogy search;
and streaming ingestion of line deliveries.
"""
