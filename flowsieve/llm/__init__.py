"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents, and a job function of
``(spark, root)`` that applies it to the ``documents`` table of a folder:

* ``token_counts``      token counts under a sentencepiece BPE vocabulary
* ``winnowing``         document fingerprints and their likeness
* ``simhash``           near-duplicate groups by SimHash bit distance
* ``license_scan``      licence notices inside texts
* ``decontamination``   benchmark passages inside texts, with edits
* ``line_templates``    recurring line templates
* ``language_id``       language of a text by a byte convolutional network
* ``toxicity``          toxicity of a text by subword-bag embeddings
* ``mixing``            mixing sources to target weights
* ``token_files``       token ids in compressed, checksummed blocks
* ``multi_index``       nearest vectors by an inverted multi-index
* ``infill``            texts rearranged for filling in the middle
* ``turn_repair``       conversations put in order at the least cost

``ordering`` and ``components`` are helpers: neighbours and running totals in
key order, and connected components of a link table.
"""
