"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame and
a ``*_job(spark, data_dir)`` wrapper that reads its tables:

* ``token_counts``      - token counts of whole texts with a byte-level BPE vocabulary
* ``packing``           - packing tokenised documents into fixed-length sequences
* ``vector_links``      - near-duplicate vectors by cosine similarity
* ``licenses``          - license phrases and notices in texts
* ``mixing``            - sampling a corpus to target shares of sources, languages and topics
* ``near_duplicates``   - near-duplicate texts by shingle overlap
* ``quality``           - a learned text-quality score
* ``language``          - a learned language label
* ``exact_duplicates``  - identical texts
* ``page_text``         - the main text of web pages
* ``conversations``     - repairing the order of turns in conversations
* ``repeated_passages`` - removing passages that occur earlier in the corpus
* ``phrases``           - phrases whose words stand together unusually often

``byte_bpe``, ``word_hashing``, ``components`` and ``stored`` are shared helpers.
"""
