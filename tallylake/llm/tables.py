"""Corpus tables, each stored as a Parquet file or directory `<name>.parquet` under a data directory.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, and binary `quality` and `toxic` labels, for a subset of documents
- `benchmark`: `item_id`, and either `text` or `question` and `answer`
- `embeddings`: `vec_id`, `embedding`
- `conversations`: `conv_id`, `turn`, `role`, `text`
"""

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any columns beyond the documented schema."""
    return spark.read.parquet(table_path(data_dir, name))
