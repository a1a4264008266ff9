"""DuckDB reference queries for the ingestion and export jobs."""

from liftline.schema import POINT_COLUMNS
from liftline.sources.tables import RAW_TABLES

BOTH_SHARDS = (
    "(SELECT * FROM purchases UNION ALL BY NAME SELECT * FROM purchases_delta)"
)

_DOUBLE_COLUMNS = (
    "purchase_sum",
    *POINT_COLUMNS,
    "product_quantity",
    "trn_sum_from_iss",
)
_SOURCES = {
    table: BOTH_SHARDS if table == "purchases" else table for table in RAW_TABLES
}

UNION_PURCHASE_SHARDS = f"""
SELECT * REPLACE ({", ".join(f"if(isnan({c}), NULL, {c}) AS {c}" for c in _DOUBLE_COLUMNS)})
FROM {BOTH_SHARDS}
"""

INGEST_RAW_TABLES = " UNION ALL ".join(f"""
    SELECT {run} AS run_number, '{table}' AS table_name, count(*) AS n_rows,
           (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE SELECT * FROM {source})) AS n_cols,
           {run} = 2 AS reused
    FROM {source}
    """ for run in (1, 2) for table, source in _SOURCES.items())

PREDICTIONS_CSV_ROUND_TRIP = """
SELECT *, p_treatment - p_control AS uplift_score,
       if(p_treatment > p_control, 'Include', 'Exclude') AS recommendation
FROM holdout_scores
"""
