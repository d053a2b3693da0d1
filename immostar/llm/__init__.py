"""Operators for preparing language-model training text.

Every module works on a table of documents (an integer id and a text) and is
written as Spark jobs; where a step needs Python it is an Arrow batch function
inside a Spark plan. Nothing outside this subpackage imports it.

* ``token_counts``     - token counts per document
* ``token_files``      - token ids in Arrow stream files of equal-length rows
* ``repeated_spans``   - long passages that earlier documents already hold
* ``benchmark_leaks``  - benchmark passages inside documents
* ``edit_fingerprints``- fingerprints whose likeness follows edit distance
* ``toxicity``         - learned, weighted lexicon
* ``quality``          - classifier from trusted and unlabelled text
* ``languages``        - language by cross-parsing
* ``near_duplicates``  - exact Jaccard links on word shingles
* ``mixing``           - sampling of sources to target weights
* ``packing``          - training sequences of one length from uneven examples
* ``conversation_prefixes`` - tree of the beginnings that conversations share
* ``vector_codes``     - short codes for vectors from fitted codebooks

Shared helpers: ``words`` (vectorised words and hashes), ``tables``
(inputs of the queries), ``encoding`` and ``word_ids`` (tokenizers with a memory).
"""
