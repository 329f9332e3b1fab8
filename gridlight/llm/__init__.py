"""Operations for preparing text corpora for language-model training.

Each module holds one operation with its general interface and, at its end, a
query over the ``documents`` table of a tables directory:

* ``quality_rules``    - filter rules run as a short-circuit cascade.
* ``toxicity``         - classifier chain over toxicity labels.
* ``quality_model``    - naive Bayes weighted linear SVM for document quality.
* ``fingerprints``     - SimHash fingerprints and radius search, in SQL functions.
* ``near_duplicates``  - SimHash groups found with vantage-point trees.
* ``pieces``           - SentencePiece encoding of words that share prefixes.
* ``packing``          - best-fit packing of token sequences.
* ``language_id``      - language identification from character n-grams.
* ``language_model``   - attention language model scores.
* ``secrets``          - incremental secret scans of content-addressed texts.
* ``spelling``         - spelling variants one letter apart, tied to their most frequent form.
* ``line_runs``        - removal of lines that many documents share.
* ``turns``            - cheapest repair of faulty conversations.
"""
