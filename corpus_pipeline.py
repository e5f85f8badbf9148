"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, root) and returns a DataFrame that is written as Parquet
and read again as the next stage's docs. All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.mixing import mix_documents
from cobertura.llm.packing import pack_documents
from cobertura.llm.personal_data import remove_personal_data
from cobertura.llm.quality import remove_poor_text
from cobertura.llm.simhash import near_duplicate_groups
from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; a null doc_id matches a null one."""
    ids = ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many of their source share."""
    return remove_poor_text(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat a doc_id become one row. Rows without a doc_id can't stand for a
    group and all stay.
    """
    groups = near_duplicate_groups(docs.filter("doc_id is not null"))
    chosen = _with_ids(docs, groups.filter("doc_id = component_id")).dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.filter("doc_id is null"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data generalised and terms that reveal it removed."""
    return remove_personal_data(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample of the documents with balanced sources, languages and topics."""
    return mix_documents(docs).filter("sampled").select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, one row per piece with its ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
