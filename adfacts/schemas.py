"""Column layouts shared by every job.

Three layers:

* bronze: the raw platform reports as a connector lands them. Every report
  column is text; the reader selects the declared columns by name and ignores
  any extra ones.
* conformed: fourteen columns that all four platforms are mapped onto.
* silver: the ten columns of the published, day-partitioned table.

The Portuguese column names of the conformed and published layers are the
published contract and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()

# Landing metadata carried by every report table.
RECORD_ID = "_record_id"
INGESTED_AT = "_ingested_at"

# Conformed layer (name, type), in order.
CONFORMED_FIELDS = [
    ("data_registro", DATE),
    ("plataforma", STRING),
    ("conta_id", STRING),
    ("conta_nome", STRING),
    ("campanha_id", STRING),
    ("campanha_nome", STRING),
    ("campanha_status", STRING),
    ("anuncio_id", STRING),
    ("anuncio_nome", STRING),
    ("anuncio_status", STRING),
    ("investimento", DOUBLE),
    ("impressoes", LONG),
    ("cliques", LONG),
    ("conversoes", DOUBLE),
]
CONFORMED_COLUMNS = [name for name, _ in CONFORMED_FIELDS]
CONFORMED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CONFORMED_FIELDS])

# Published (silver) layer, in its published order. Partitioned by `data`.
SILVER_FIELDS = [
    ("data", DATE),
    ("plataforma", STRING),
    ("campanha", STRING),
    ("conjunto_anuncio", STRING),
    ("anuncio", STRING),
    ("impressions", LONG),
    ("clicks", LONG),
    ("custo", DOUBLE),
    ("conversoes", LONG),
    ("data_atualizacao", TIMESTAMP),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_FIELDS])
PARTITION_COLUMN = "data"

# Bronze layout of the creatives dimension.
CREATIVES_FIELDS = [
    ("id", LONG),
    ("name", STRING),
    ("intended_status", STRING),
    ("campaign_id", LONG),
    ("last_modified_at", TIMESTAMP),
]
CREATIVES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CREATIVES_FIELDS])

# Run requests recorded by the scheduler.
LOAD_REQUESTS_FIELDS = [
    ("request_id", LONG),
    ("requested_at", TIMESTAMP),
    ("run_date", DATE),
    ("full_load", STRING),
    ("reprocess_date", STRING),
]
LOAD_REQUESTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOAD_REQUESTS_FIELDS])


def ddl(fields) -> str:
    """`name type, ...` text for CREATE TABLE statements."""
    return ", ".join(f"`{n}` {t.simpleString()}" for n, t in fields)
