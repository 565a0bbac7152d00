"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface, and beside it a
report function of ``(spark, data_dir)`` that applies the operator to a whole
table. Nothing else in the library imports this package.

* ``order`` -- running totals and ranks over any number of rows, without
  gathering a group in one task.
* ``sharding``, ``mixing`` -- shards that match the source mixture, and mixing
  sources to target weights, with DataFrame functions only.
* ``byte_bpe``, ``token_files`` -- exact byte-level BPE, and token ids in
  Parquet files that allow selective reads.
* ``near_duplicates``, ``fingerprints``, ``repeated_text`` -- near copies,
  document fingerprints, and passages repeated anywhere in the corpus.
* ``warc`` -- web archives with an index of byte ranges.
* ``nearest_vectors`` -- approximate nearest neighbours.
* ``toxicity`` -- a subword classifier.
"""
