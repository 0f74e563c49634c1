"""Declared raw sources.

Each source is declared by name with the columns (and Spark types) the jobs use.
``read_source`` resolves a name under a folder of parquet tables, selects exactly the
declared columns in declared order (so scans are pruned to them) and fails early
when a column is missing or has another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TS = "timestamp_ntz"

# Declared columns of the raw sources, in table order, as name -> Spark SQL type.
SOURCES: dict[str, dict[str, str]] = {
    "onboarding_applications": {
        "application_id": "bigint", "status": "string", "opportunity_id": "bigint",
        "merchant_account_id": "bigint", "line_of_business": "string", "country": "string",
        "final_reviewer_id": "bigint", "created_at": _TS, "modified_at": _TS, "loaded_at": _TS,
    },
    "dim_opportunity": {
        "opportunity_id": "bigint", "created_at": _TS, "sales_rep": "string",
        "lead_source_bucket": "string",
    },
    "dim_merchant": {
        "merchant_account_id": "bigint", "merchant_name": "string", "merchant_created_at": _TS,
    },
    "dim_country": {
        "country_key": "bigint", "country_iso_name": "string", "country_iso3_code": "string",
        "region": "string", "risk_level": "string",
    },
    "dim_user": {"user_id": "bigint", "user_name": "string"},
    "web_events": {
        "event_id": "string", "event_name": "string", "collector_tstamp": _TS,
        "dvce_created_tstamp": _TS, "derived_tstamp": _TS, "domain_userid": "string",
        "domain_sessionid": "string", "domain_sessionidx": "int", "user_id": "string",
        "user_ipaddress": "string", "useragent": "string", "os_timezone": "string",
        "page_url": "string", "page_urlhost": "string", "page_urlpath": "string",
        "page_referrer": "string", "refr_urlscheme": "string", "refr_urlhost": "string",
        "refr_urlpath": "string", "refr_urlquery": "string", "refr_urlfragment": "string",
        "refr_medium": "string", "refr_source": "string", "refr_term": "string",
        "refr_urlport": "int", "mkt_medium": "string", "mkt_source": "string",
        "mkt_term": "string", "mkt_content": "string", "mkt_campaign": "string",
        "mkt_clickid": "string", "mkt_network": "string", "pp_yoffset_max": "int",
        "br_viewheight": "int", "doc_height": "int", "unstruct_event": "string",
        "contexts": "string", "tr_orderid": "string", "tr_total": "double",
    },
    "web_page_context": {"root_id": "string", "root_tstamp": _TS, "page_view_id": "string"},
    "sensor_events": {
        "reading_id": "bigint", "sensor_id": "int", "event_type": "int", "value": "double",
    },
    "app_sessions": {"session_id": "bigint", "customer_id": "bigint", "session_type": "string"},
    "crm_contacts": {
        "contact_id": "string", "email": "string", "portfolio_interest": "bigint",
        "created_date": _TS,
    },
    "support_conversations": {
        "id": "bigint", "email": "string", "created_at": _TS, "channel": "string",
    },
    "conversation_tags": {"conversation_id": "bigint", "tag": "string"},
}


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def source_schema(name: str) -> str:
    """The declared schema of a source as a DDL string (for stream readers)."""
    return ", ".join(f"`{c}` {t}" for c, t in SOURCES[name].items())


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` and check their types."""
    declared = SOURCES[name]
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in declared if c not in present]
    if missing:
        raise ValueError(f"source {name} lacks declared columns {missing}")
    wrong = {c: present[c] for c, t in declared.items() if present[c] != t}
    if wrong:
        raise TypeError(f"source {name} has columns of undeclared types {wrong}")
    return df.select(*declared)


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Resolve a declared source under ``base`` and return its declared columns."""
    if name not in SOURCES:
        raise KeyError(f"undeclared source {name}")
    return conform(spark.read.parquet(source_path(base, name)), name)


def read_sources(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, base, n) for n in names}
