"""Writers: tables with JSON copies, per-key documents, CSV exports, vector stores."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inkwell.session import ship_package


def write_table(df: DataFrame, path: str, json_copy: bool = False) -> str:
    """Overwrite ``path`` with parquet part files; optionally a JSON-lines copy
    under ``path + '_json'`` that keeps null fields.  Returns ``path``."""
    df.write.mode("overwrite").parquet(path)
    if json_copy:
        (df.write.mode("overwrite").option("ignoreNullFields", False)
           .json(path.rstrip("/") + "_json"))
    return path


def per_key_documents(df: DataFrame, key: str, order_by: list[str] | None = None) -> DataFrame:
    """``(key, document)``: one JSON array per key holding that key's rows as
    objects, sorted by ``order_by``; null fields are left out.

    A key's document is by definition a single value, so its rows meet in
    one aggregate buffer; the partial aggregation before the shuffle keeps
    the exchange per key small.
    """
    order_by = order_by or [c for c in df.columns if c != key][:1]
    fields = df.columns
    sort_struct = F.struct(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(order_by)],
                           F.struct(*fields).alias("row"))
    docs = (df.groupBy(key)
              .agg(F.array_sort(F.collect_list(sort_struct)).alias("_rows"))
              .select(key, F.to_json(F.transform("_rows", lambda r: r["row"])).alias("document")))
    return docs


def _file_name(key: str) -> str:
    """The key, percent-encoded; readers skip names that start with a dot or underscore."""
    name = quote(key, safe=" ")
    return f"%{ord(name[0]):02X}{name[1:]}" if name[:1] in ("_", ".") else name


def write_per_key(docs: DataFrame, path: str, key: str, compress: bool = True) -> str:
    """Write one file per key: ``path/<encoded key>.json[.gz]``.

    Tasks write their documents straight to the store, so no folder is made per
    key.  A repeated task writes the same files again.  Null keys have no file.
    """
    ending = ".json.gz" if compress else ".json"

    def write(rows: Iterator[Row]) -> None:
        store, root = FileSystem.from_uri(path)
        store.create_dir(root, recursive=True)
        for name, document in rows:
            with store.open_output_stream(f"{root}/{_file_name(name)}{ending}", compression=None) as out:
                if compress:
                    with gzip.GzipFile(filename="", mode="wb", fileobj=out, mtime=0) as packed:
                        packed.write(document)
                else:
                    out.write(document)

    ship_package(docs.sparkSession)
    # Rows come a few at a time, by their size: a batch of a set number of rows would hold too many long documents.
    docs.where(F.col(key).isNotNull()).select(F.col(key).cast("string"), F.col("document").cast("binary")).foreachPartition(write)
    return path


def read_per_key(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read per-key documents back as ``(key, document)``."""
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)\.json(\.gz)?$", 1)
    # Spark gives file paths as URIs, in which the encoded name is encoded once more.
    return (spark.read.option("wholetext", True).text(path)
                 .select(F.url_decode(F.url_decode(name)).alias(key), F.col("value").alias("document")))


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def vectors_to_keyed_json(vectors: DataFrame, key: str = "tag", emb: str = "emb") -> Column:
    """One JSON object ``{"emb": {key: [...]}}`` expression over a vector table
    (vocabulary-sized inputs only)."""
    return F.to_json(F.struct(F.map_from_entries(F.collect_list(F.struct(key, emb))).alias("emb")))


def write_vectors(vectors: DataFrame, path: str) -> str:
    vectors.write.mode("overwrite").parquet(path)
    return path


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
