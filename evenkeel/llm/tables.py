"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from evenkeel.sources.filesystem import Folder
from evenkeel.sources.tables import Table

_SMALL_FILE_BYTES = 128 << 20

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has only a few small files.

    Text is expensive to process per byte, and a small file is often a single row group that would
    be read by one task.
    """
    documents = DOCUMENTS.read(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = len(documents.inputFiles())
    table_dir = Folder(spark, DOCUMENTS.path(data_dir))
    needs_repartition = (
        n_files < n_cores and table_dir.size() < n_files * _SMALL_FILE_BYTES
    )
    return documents.repartition(n_cores) if needs_repartition else documents


def fingerprint_table_files(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Hash file metadata to detect added, removed or rewritten table files without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table.path(data_dir) for table in tables])
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(zeroifnull(digest))).first()[0]
