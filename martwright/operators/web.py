"""Web event models: clean events, page views, sessions, visitors and daily channels.

The chain is a sequence of grouped aggregations (event -> page view -> session ->
visitor / day), each combined map-side by Spark, so a device or session holding a
large share of the rows never lands whole in one task. "First" attributes use
``min_by`` over an explicit ``(time, id)`` ordering instead of a row_number window.

Clean events are the events kept by deduplication, attached to exactly one page
view, and not from a bot.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.business_time import hour_index, second_index
from martwright.functions.web import (
    default_engagement, event_time, flag_condition, is_bot, json_field, parsed_json, referer_medium,
)
from martwright.operators.sequence import ordered_scan


@dataclass(frozen=True)
class WebRules:
    heartbeat_s: int = 10
    engaged_s: int = 30
    bot_tokens: tuple[str, ...] | None = None


DEFAULT_WEB_RULES = WebRules()

# Columns of an event carried to its page view's first-event attributes.
LANDING_COLUMNS = [
    "domain_userid", "domain_sessionid", "page_url", "page_urlhost", "page_urlpath", "page_referrer",
    "refr_urlscheme", "refr_urlhost", "refr_urlport", "refr_urlpath", "refr_urlquery", "refr_urlfragment",
    "refr_medium", "refr_source", "refr_term", "mkt_medium", "mkt_source", "mkt_term", "mkt_content",
    "mkt_campaign", "mkt_clickid", "mkt_network", "os_timezone",
]


# ---------------------------------------------------------------- events

# What every page view needs of its events; jobs add the first-event attributes that their results show.
PAGE_VIEW_EVENT_COLUMNS = ["event_id", "event_name", "collector_tstamp", "derived_tstamp", "is_bot",
                           "pp_yoffset_max", "br_viewheight", "doc_height"]


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of a whole row, equal only for rows equal in every column, NULL being equal to NULL.

    The row is written as JSON, which names its columns, so a value in one column differs from the same
    value in another.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(text, 256))


def with_row_digest(events: DataFrame) -> DataFrame:
    """Events with their ``row_digest``; one stored with an event is not worked out again."""
    cols = [c for c in events.columns if c != "row_digest"]
    stored = [F.col("row_digest")] if len(cols) < len(events.columns) else []
    return events.withColumn("row_digest", F.coalesce(*stored, row_digest(cols)))


def deduplicate_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Resolve repeated event ids in one pass over the events.

    Per event id: ``copies``, ``first_collector_tstamp``, ``kept`` and ``row``, the event's
    row at its earliest collector time, holding ``columns`` only (all by default). ``kept`` is
    true when every row at that time is identical in all columns: the least and the greatest
    row digest at that time agree. Only the chosen columns are shuffled, and the aggregation is
    combined map-side, so a group of copies holding a large share of the rows is reduced first.
    Events that carry a ``row_digest`` need no other columns than the chosen ones.
    """
    ts = F.col("collector_tstamp")
    rows = events if "row_digest" in events.columns else with_row_digest(events)
    carried = F.struct(*[F.col(c) for c in columns or events.columns if c != "row_digest"])
    neg = -F.unix_micros(ts.cast("timestamp"))
    # only copies of one event are compared, for which half of the digest's 256 bits are plenty
    digest = F.substring("row_digest", 1, 16).alias("f")
    agg = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(ts.alias("t"), digest, carried.alias("r"))).alias("lo"),
        F.max(F.struct(neg.alias("t"), digest)).alias("hi"))
    return agg.select("event_id", "copies", F.col("lo.t").alias("first_collector_tstamp"),
                      (F.col("lo.f") == F.col("hi.f")).alias("kept"), F.col("lo.r").alias("row"))


def kept_events(dedup: DataFrame) -> DataFrame:
    """The kept row of each kept event: its row at the earliest collector time.

    The event id is the one that the events were grouped by, so a join on it finds them dealt by it already.
    """
    columns = dedup.schema["row"].dataType.names
    return dedup.filter("kept").select(*[F.col(c if c == "event_id" else f"row.{c}") for c in columns])


def quarantined_events(events: DataFrame, dedup: DataFrame) -> DataFrame:
    """All copies, as collected, of the events whose earliest copies disagree."""
    conflicts = dedup.filter(~F.col("kept")).select("event_id")
    return events.join(conflicts, "event_id", "left_semi")


def page_view_links(context: DataFrame) -> DataFrame:
    """Events whose context rows carry exactly one distinct non-NULL page view id."""
    return (context.filter(F.col("page_view_id").isNotNull())
            .groupBy("root_id")
            .agg(F.max("page_view_id").alias("__last"), F.min("page_view_id").alias("page_view_id"))
            .filter(F.col("__last") == F.col("page_view_id")).drop("__last"))


def attach_page_context(events: DataFrame, context: DataFrame) -> DataFrame:
    """Inner join of events to their single page view id."""
    links = page_view_links(context)
    return events.join(links, events["event_id"] == links["root_id"], "inner").drop("root_id")


def flag_bots(events: DataFrame, rules: WebRules = DEFAULT_WEB_RULES, col: str = "is_bot") -> DataFrame:
    """Events with their bot flag; one that they carry is kept, so they need no user agent any more."""
    return events if col in events.columns else events.withColumn(col, is_bot("useragent", rules.bot_tokens and list(rules.bot_tokens)))


def filter_bots(events: DataFrame, rules: WebRules = DEFAULT_WEB_RULES, keep_flagged: bool = False) -> DataFrame:
    flagged = flag_bots(events, rules)
    return flagged if keep_flagged else flagged.filter(~F.col("is_bot")).drop("is_bot")


def with_event_time(events: DataFrame, col: str = "event_time") -> DataFrame:
    return events.withColumn(col, event_time())


def filter_events(events: DataFrame, names: list[str] | None = None, require: list[str] = ()) -> DataFrame:
    """Keep listed event names and rows with non-NULL required columns."""
    cond = F.lit(True)
    if names:
        cond = cond & F.col("event_name").isin(names)
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return events.filter(cond)


def linked_events(kept: DataFrame, context: DataFrame, rules: WebRules = DEFAULT_WEB_RULES) -> DataFrame:
    """All kept events with ``page_view_id``, NULL unless they have exactly one, and ``is_bot``."""
    links = page_view_links(context)
    return flag_bots(kept.join(links, kept["event_id"] == links["root_id"], "left").drop("root_id"), rules)


def clean_events(kept: DataFrame, context: DataFrame, rules: WebRules = DEFAULT_WEB_RULES) -> DataFrame:
    """Kept events with exactly one page view, not from a bot, with ``event_time``."""
    return with_event_time(filter_bots(attach_page_context(kept, context), rules))


# ---------------------------------------------------------------- page views

def _scroll_pct() -> Column:
    y, vh, dh = F.col("pp_yoffset_max"), F.col("br_viewheight"), F.col("doc_height")
    pct = F.lit(100.0) * (y + vh) / dh
    ok = (F.col("event_name") == "page_ping") & y.isNotNull() & vh.isNotNull() & dh.isNotNull() & (dh != 0)
    return F.when(ok, F.least(F.greatest(pct, F.lit(0.0)), F.lit(100.0)))


def page_view_details(clean: DataFrame, rules: WebRules = DEFAULT_WEB_RULES) -> DataFrame:
    """One row per page view with measures and the first event's attributes, those of ``LANDING_COLUMNS`` that events carry.

    Heartbeats are gathered as a set, which holds at most one number for each interval of the page view's duration; a
    distinct count would shuffle the attributes twice, once for every heartbeat.
    """
    t = F.col("event_time")
    carried = [F.col(c) for c in LANDING_COLUMNS if c in clean.columns]
    first = [F.min_by(F.struct(*carried), F.struct(t, F.col("event_id"))).alias("first")] if carried else []
    bucket = F.when(F.col("event_name") == "page_ping", F.floor(second_index(t) / rules.heartbeat_s))
    pv = clean.groupBy("page_view_id").agg(
        *first,
        F.min(t).alias("page_view_start"), F.max(t).alias("page_view_end"),
        (F.size(F.collect_set(bucket)) * rules.heartbeat_s).cast("bigint").alias("time_engaged_in_s"),
        F.max(_scroll_pct()).alias("max_scroll_pct"))
    pv = pv.select("page_view_id", *(["first.*"] if carried else []), "page_view_start", "page_view_end", "time_engaged_in_s",
                   "max_scroll_pct")
    return pv.withColumn("bounced", F.col("time_engaged_in_s") == 0) \
        .withColumn("engaged", F.col("time_engaged_in_s") >= rules.engaged_s)


def number_in_session(page_views: DataFrame) -> DataFrame:
    """``page_view_in_session_index`` from 1 by (start, id) within each session; NULL without one."""
    with_session = page_views.filter(F.col("domain_sessionid").isNotNull()).withColumn("__one", F.lit(1))
    scanned = ordered_scan(with_session, ["domain_sessionid"],
                           [F.col("page_view_start"), F.col("page_view_id")],
                           hour_index("page_view_start"), total=["__one"])
    numbered = scanned.withColumn("page_view_in_session_index", F.col("cum___one").cast("int")) \
        .drop("__one", "cum___one")
    without = page_views.filter(F.col("domain_sessionid").isNull()) \
        .withColumn("page_view_in_session_index", F.lit(None).cast("int"))
    return numbered.unionByName(without)


PAGE_VIEW_COLUMNS = [
    "page_view_id", "domain_userid", "domain_sessionid", "page_url", "page_view_start", "page_view_end",
    "time_engaged_in_s", "max_scroll_pct", "bounced", "engaged", "page_view_in_session_index",
]


def page_views(clean: DataFrame, rules: WebRules = DEFAULT_WEB_RULES) -> DataFrame:
    return number_in_session(page_view_details(clean, rules)).select(*PAGE_VIEW_COLUMNS)


def scroll_depth(clean: DataFrame) -> DataFrame:
    pings = clean.filter(F.col("event_name") == "page_ping")
    return pings.groupBy("page_view_id").agg(F.count(F.lit(1)).alias("pings"),
                                             F.max(_scroll_pct()).alias("max_scroll_pct"))


# ---------------------------------------------------------------- sessions and visitors

SESSION_COLUMNS = [
    "domain_sessionid", "domain_userid", "session_start", "session_end", "page_views", "time_engaged_in_s",
    "engaged_page_views", "bounced_page_views", "user_engaged", "user_bounced", "landing_page_url",
    "referer_medium", "referer_url_host", "marketing_campaign",
]


def session_details(pv_details: DataFrame, engagement: Column | None = None) -> DataFrame:
    """One row per session from page-view details, with the landing attributes that page views carry."""
    landing_cols = [c for c in LANDING_COLUMNS if c != "domain_sessionid" and c in pv_details.columns]
    landing = F.min_by(F.struct(*[F.col(c) for c in landing_cols]),
                       F.struct(F.col("page_view_start"), F.col("page_view_id")))
    s = pv_details.filter(F.col("domain_sessionid").isNotNull()).groupBy("domain_sessionid").agg(
        landing.alias("l"),
        F.min("page_view_start").alias("session_start"), F.max("page_view_end").alias("session_end"),
        F.count(F.lit(1)).alias("page_views"),
        F.sum("time_engaged_in_s").cast("bigint").alias("time_engaged_in_s"),
        F.count_if(F.col("engaged")).alias("engaged_page_views"),
        F.count_if(F.col("bounced")).alias("bounced_page_views"))
    s = s.select("domain_sessionid", "l.*", "session_start", "session_end", "page_views", "time_engaged_in_s",
                 "engaged_page_views", "bounced_page_views")
    cond = default_engagement() if engagement is None else engagement
    shown = {"page_url": F.col("page_url").alias("landing_page_url"),
             "refr_medium": referer_medium("refr_medium").alias("referer_medium"),
             "refr_urlhost": F.col("refr_urlhost").alias("referer_url_host"),
             "mkt_campaign": F.col("mkt_campaign").alias("marketing_campaign")}
    return s.select("*", flag_condition(cond).alias("user_engaged"),
                    ((F.col("page_views") == 1) & (F.col("bounced_page_views") == 1)).alias("user_bounced"),
                    *[column for source, column in shown.items() if source in landing_cols])


def sessions(pv_details: DataFrame, engagement: Column | None = None) -> DataFrame:
    return session_details(pv_details, engagement).select(*SESSION_COLUMNS)


def web_users(sessions_df: DataFrame) -> DataFrame:
    """One row per visitor cookie with first-touch attributes of its first session."""
    first = F.min_by(F.struct(F.col("referer_medium").alias("first_referer_medium"),
                              F.col("referer_url_host").alias("first_referer_url_host"),
                              F.col("marketing_campaign").alias("first_marketing_campaign")),
                     F.struct(F.col("session_start"), F.col("domain_sessionid")))
    u = sessions_df.filter(F.col("domain_userid").isNotNull()).groupBy("domain_userid").agg(
        F.min("session_start").alias("first_seen"), F.max("session_end").alias("last_seen"),
        F.count(F.lit(1)).alias("sessions"), F.sum("page_views").cast("bigint").alias("page_views"),
        F.sum("time_engaged_in_s").cast("bigint").alias("time_engaged_in_s"), first.alias("f"))
    return u.select("domain_userid", "first_seen", "last_seen", "sessions", "page_views", "time_engaged_in_s",
                    "f.*")


CHANNEL_DIMENSIONS = [
    "local_date", "referer_url", "referer_url_scheme", "referer_url_host", "referer_url_port",
    "referer_url_path", "referer_url_query", "referer_url_fragment", "referer_medium", "referer_source",
    "referer_term", "marketing_medium", "marketing_source", "marketing_term", "marketing_content",
    "marketing_campaign", "marketing_click_id", "marketing_network",
]
# The session attribute that each dimension but the date shows.
CHANNEL_SOURCES = dict(zip(CHANNEL_DIMENSIONS[1:], [
    "page_referrer", "refr_urlscheme", "refr_urlhost", "refr_urlport", "refr_urlpath", "refr_urlquery",
    "refr_urlfragment", "referer_medium", "refr_source", "refr_term", "mkt_medium", "mkt_source", "mkt_term",
    "mkt_content", "mkt_campaign", "mkt_clickid", "mkt_network"], strict=True))
CHANNEL_MEASURES = ["users", "attributed_users", "users_engaged", "users_bounced", "time_engaged_in_s",
                    "engaged_page_views", "bounced_page_views"]


def local_date(ts: str, tz: str) -> Column:
    """Calendar date of a UTC wall time in the zone ``tz`` (UTC when NULL)."""
    return F.to_date(F.from_utc_timestamp(F.col(ts).cast("timestamp"), F.coalesce(F.col(tz), F.lit("UTC"))))


def channel_sessions(sess_details: DataFrame, identity: DataFrame) -> DataFrame:
    """Sessions with the device's attributed user and the channel dimensions whose attributes they carry."""
    ids = identity.select(F.col("domain_userid").alias("__d"), F.col("user_id").alias("__u"))
    s = sess_details.join(ids, sess_details["domain_userid"] == ids["__d"], "left")
    return s.select(
        local_date("session_start", "os_timezone").alias("local_date"),
        *[F.col(source).alias(name) for name, source in CHANNEL_SOURCES.items() if source in s.columns],
        "domain_sessionid", "domain_userid",
        F.when(F.col("domain_userid").isNotNull(), F.coalesce(F.col("__u"), F.col("domain_userid")))
        .alias("attributed_user_id"),
        "user_engaged", "user_bounced", "time_engaged_in_s", "engaged_page_views", "bounced_page_views")


def _channel_measures() -> list[Column]:
    return [F.count_distinct("domain_userid").alias("users"),
            F.count_distinct("attributed_user_id").alias("attributed_users"),
            F.count_if(F.col("user_engaged")).alias("users_engaged"),
            F.count_if(F.col("user_bounced")).alias("users_bounced"),
            F.sum("time_engaged_in_s").cast("bigint").alias("time_engaged_in_s"),
            F.sum("engaged_page_views").cast("bigint").alias("engaged_page_views"),
            F.sum("bounced_page_views").cast("bigint").alias("bounced_page_views")]


def channels_daily(ch_sessions: DataFrame) -> DataFrame:
    """Sessions grouped by local day and the 17 landing referrer and marketing fields."""
    return ch_sessions.groupBy(*CHANNEL_DIMENSIONS).agg(*_channel_measures())


def campaigns_daily(ch_sessions: DataFrame) -> DataFrame:
    keys = ["local_date", "marketing_source", "marketing_medium", "marketing_campaign"]
    return (ch_sessions.filter(F.col("marketing_campaign").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sessions"), *_channel_measures()))


def channel_mapping(spark: SparkSession, mapping: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(sorted(mapping.items()), "referer_url_host string, channel string")


def session_channels(sessions_df: DataFrame, mapping: DataFrame | dict[str, str]) -> DataFrame:
    """Channel from a referrer-host mapping, else the session's referer medium (see ``with_channel``)."""
    return with_channel(sessions_df, mapping).select("domain_sessionid", "referer_url_host", "channel")


def with_channel(sessions_df: DataFrame, mapping: DataFrame | dict[str, str]) -> DataFrame:
    """Sessions with ``channel``: the mapped referrer host's channel, else the referer medium.

    A mapping held in memory as a dict is applied as a literal map lookup inside the
    projection: no join, no shuffle of the sessions. A mapping given as a table is joined;
    Spark broadcasts it when its estimated size is under the broadcast threshold and
    shuffles it otherwise.
    """
    if isinstance(mapping, dict):
        lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv]) if mapping \
            else F.create_map().cast("map<string,string>")
        mapped = F.when(F.col("referer_url_host").isNotNull(),
                        F.element_at(lookup, F.col("referer_url_host")))
        return sessions_df.withColumn("channel", F.coalesce(mapped, F.col("referer_medium")))
    m = mapping.select(F.col("referer_url_host").alias("__h"), F.col("channel").alias("__c"))
    j = sessions_df.join(m, sessions_df["referer_url_host"] == m["__h"], "left")
    return j.withColumn("channel", F.coalesce(F.col("__c"), F.col("referer_medium"))).drop("__h", "__c")


def channel_revenue_daily(sess_details: DataFrame, clean: DataFrame,
                          mapping: DataFrame | dict[str, str]) -> DataFrame:
    """Per local day of session start and acquisition channel: sessions, converting sessions,
    transactions and revenue (sum of ``tr_total``); a transaction counts for the session it carries.

    Transactions are summed per session map-side before the shuffle; the channel is attached
    to the session rows themselves (``with_channel``), so sessions are never joined with
    themselves.
    """
    tx = (clean.filter((F.col("event_name") == "transaction") & F.col("domain_sessionid").isNotNull())
          .groupBy("domain_sessionid")
          .agg(F.count(F.lit(1)).alias("__n"), F.sum("tr_total").alias("__revenue")))
    s = with_channel(sess_details.select("domain_sessionid", "referer_url_host", "referer_medium",
                                         local_date("session_start", "os_timezone").alias("local_date")),
                     mapping)
    j = s.join(tx, "domain_sessionid", "left")
    return j.groupBy("local_date", "channel").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("__n").alias("converting_sessions"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("__revenue").alias("revenue"))


def engaged_sessions(sessions_df: DataFrame, condition: Column | None = None) -> DataFrame:
    cond = default_engagement() if condition is None else condition
    return sessions_df.select("domain_sessionid", "page_views", "time_engaged_in_s", "engaged_page_views",
                              flag_condition(cond).alias("user_engaged"))


# Funnel steps as (event name, result column), in the order a visitor moves through them.
FUNNEL_STEPS = [
    ("page_view", "page_view_sessions"),
    ("change_form", "form_change_sessions"),
    ("submit_form", "form_submit_sessions"),
    ("transaction", "transaction_sessions"),
]


def session_funnel(sess_details: DataFrame, clean: DataFrame) -> DataFrame:
    """Per local day of session start and landing page: sessions, and sessions with at least
    one event of each funnel step (an event counts for the session it carries).

    The step flags are aggregated per session map-side before the shuffle, so a session or a
    landing page holding a large share of events only adds rows to partial aggregates.
    """
    flags = clean.filter(F.col("domain_sessionid").isNotNull()).groupBy("domain_sessionid").agg(
        *[F.bool_or(F.col("event_name") == name).alias(f"__{col}") for name, col in FUNNEL_STEPS])
    s = sess_details.select("domain_sessionid", "landing_page_url",
                            local_date("session_start", "os_timezone").alias("local_date"))
    j = s.join(flags, "domain_sessionid", "left")
    steps = [F.count_if(F.coalesce(F.col(f"__{col}"), F.lit(False))).alias(col) for _, col in FUNNEL_STEPS]
    return j.groupBy("local_date", "landing_page_url").agg(F.count(F.lit(1)).alias("sessions"), *steps) \
        .withColumn("conversion_rate", F.col("transaction_sessions") / F.col("sessions"))


# ---------------------------------------------------------------- content and interactions

def content_performance(pv_details: DataFrame, clean: DataFrame) -> DataFrame:
    converting = (clean.filter((F.col("event_name") == "transaction") & F.col("domain_sessionid").isNotNull())
                  .select(F.col("domain_sessionid").alias("__s")).distinct().withColumn("__conv", F.lit(True)))
    pv = pv_details.join(converting, pv_details["domain_sessionid"] == converting["__s"], "left")
    return pv.groupBy(F.col("page_urlhost").alias("host"), F.col("page_urlpath").alias("path")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("domain_userid").alias("visitors"),
        F.sum("time_engaged_in_s").cast("bigint").alias("time_engaged_in_s"),
        (F.count_if(F.col("bounced")) / F.count(F.lit(1))).alias("bounce_rate"),
        (F.count_if(F.coalesce(F.col("__conv"), F.lit(False))) / F.count(F.lit(1))).alias("converting_share"))


def page_popularity(pv_details: DataFrame) -> DataFrame:
    return pv_details.groupBy(F.col("page_urlhost").alias("host"), F.col("page_urlpath").alias("path")) \
        .agg(F.count(F.lit(1)).alias("views"))


def link_clicks(events: DataFrame) -> DataFrame:
    clicks = events.filter(F.col("event_name") == "link_click") \
        .withColumn("target_url", json_field("unstruct_event", "$.data.targetUrl"))
    return clicks.groupBy("page_urlhost", "page_urlpath", "target_url").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("domain_userid").alias("visitors"))


def form_interactions(events: DataFrame) -> DataFrame:
    forms = events.filter(F.col("event_name").isin("change_form", "submit_form")) \
        .withColumn("form_id", json_field("unstruct_event", "$.data.formId"))
    submit = F.col("event_name") == "submit_form"
    out = forms.groupBy("form_id").agg(
        F.count_if(F.col("event_name") == "change_form").alias("changes"),
        F.count_if(submit).alias("submissions"),
        F.count_distinct("domain_sessionid").alias("sessions_touched"),
        F.count_distinct(F.when(submit, F.col("domain_sessionid"))).alias("sessions_submitted"))
    return out.withColumn("submit_rate", F.try_divide(F.col("sessions_submitted").cast("double"),
                                                      F.col("sessions_touched")))


def social_interactions(events: DataFrame) -> DataFrame:
    social = events.filter(F.col("event_name") == "social_interaction").select(
        json_field("unstruct_event", "$.data.network").alias("network"),
        json_field("unstruct_event", "$.data.action").alias("action"),
        json_field("unstruct_event", "$.data.target").alias("target"), "domain_userid")
    return social.groupBy("network", "action", "target").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_distinct("domain_userid").alias("visitors"))


# Fields that an event needs besides those of every event, by event name; JSON members of ``data`` by path.
COMMON_FIELDS = ["domain_userid", "domain_sessionid", "page_url", "page_view_id"]
FIELDS_BY_EVENT = {
    "page_ping": ["pp_yoffset_max"], "link_click": ["targetUrl"], "change_form": ["formId"],
    "submit_form": ["formId"], "social_interaction": ["network", "action"],
    "transaction": ["tr_orderid", "tr_total"],
}
PAYLOAD_FIELDS = {"targetUrl", "formId", "network", "action"}


def required_fields(event_name: str = "event_name") -> Column:
    """The names of the fields that an event of this name must carry."""
    common = F.array(*[F.lit(f) for f in COMMON_FIELDS])
    out = common
    for name, fields in FIELDS_BY_EVENT.items():
        more = F.concat(common, F.array(*[F.lit(f) for f in fields]))
        out = F.when(F.col(event_name) == name, more).otherwise(out)
    return out


def with_missing_fields(events: DataFrame, context: DataFrame) -> DataFrame:
    """Events with ``missing_fields``, the required fields they lack, and ``complete``.

    A page view id is present when the event belongs to exactly one page view.
    """
    links = page_view_links(context)
    linked = events.join(links, events["event_id"] == links["root_id"], "left").drop("root_id")
    lacking = []
    for field in [*COMMON_FIELDS, *sorted({f for fields in FIELDS_BY_EVENT.values() for f in fields})]:
        value = json_field("unstruct_event", f"$.data.{field}") if field in PAYLOAD_FIELDS else F.col(field)
        lacking.append(F.when(value.isNull(), F.lit(field)))
    missing = F.array_intersect(required_fields(), F.array_compact(F.array(*lacking)))
    return linked.withColumn("missing_fields", missing).withColumn("complete", F.size("missing_fields") == 0)


def tracking_report(checked: DataFrame) -> DataFrame:
    """Per event name and required field: events of that name, and those without the field."""
    kinds = checked.groupBy("event_name", "missing_fields").agg(F.count(F.lit(1)).alias("n"))
    rows = kinds.select("event_name", "missing_fields", "n", F.explode(required_fields()).alias("field"))
    lacks = F.array_contains("missing_fields", F.col("field"))
    return rows.groupBy("event_name", "field").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum(F.when(lacks, F.col("n")).otherwise(0)).cast("bigint").alias("missing"))


def page_flows(pv_details: DataFrame) -> DataFrame:
    """Per page, the pages viewed next in the session, or the exit, with counts and shares.

    Moves come from an ordered scan and exits from one aggregation, so a long session is split over tasks.
    """
    rows = pv_details.filter(F.col("domain_sessionid").isNotNull()).select(
        "domain_sessionid", "page_view_id", "page_view_start", F.col("page_urlhost").alias("host"),
        F.col("page_urlpath").alias("path"))
    order = [F.col("page_view_start"), F.col("page_view_id")]
    scanned = ordered_scan(rows, ["domain_sessionid"], order, hour_index("page_view_start"),
                           lag=["page_view_id", "host", "path"])
    moves = scanned.filter(F.col("prev_page_view_id").isNotNull()).select(
        "domain_sessionid", F.col("prev_host").alias("host"), F.col("prev_path").alias("path"),
        F.lit(False).alias("is_exit"), F.col("host").alias("next_host"), F.col("path").alias("next_path"))
    exits = rows.groupBy("domain_sessionid").agg(F.max_by(F.struct("host", "path"), F.struct(*order)).alias("l")) \
        .select("domain_sessionid", "l.host", "l.path", F.lit(True).alias("is_exit"),
                F.lit(None).cast("string").alias("next_host"), F.lit(None).cast("string").alias("next_path"))
    flows = moves.unionByName(exits).groupBy("host", "path", "is_exit", "next_host", "next_path").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("domain_sessionid").alias("sessions"))
    return flows.withColumn("share", F.col("page_views") / F.sum("page_views").over(Window.partitionBy("host", "path")))


def visitor_retention(sessions_df: DataFrame, identity: DataFrame) -> DataFrame:
    """Weekly cohorts of visitors by the week first seen, and how many come back in each later week."""
    ids = identity.select("domain_userid", F.col("user_id").alias("__u"))
    seen = sessions_df.filter(F.col("domain_userid").isNotNull()).join(ids, "domain_userid", "left") \
        .select(F.coalesce("__u", "domain_userid").alias("visitor"),
                F.trunc(F.to_date("session_start"), "week").alias("week")).distinct()
    # a visitor has one row for each week, so these windows stay small
    cohorts = seen.withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor")))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


# ---------------------------------------------------------------- column conventions and entities

def conformed_name(name: str) -> str:
    """Naming rules: tr_ -> txn_, ti_ -> item_, and a trailing 'id' gets an underscore."""
    out = name
    if out.startswith("tr_"):
        out = "txn_" + out[3:]
    elif out.startswith("ti_"):
        out = "item_" + out[3:]
    if re.search(r"[^_]id$", out):
        out = out[:-2] + "_id"
    return out


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename columns by the naming rules; two columns mapping to one name is an error."""
    names = [conformed_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after renaming: {dupes}")
    return df.toDF(*names)


_NUMERIC = "^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def shred_contexts(events: DataFrame, col: str = "contexts") -> DataFrame:
    """One row per entity of a context object's ``data`` array, typed fields or NULL."""
    parsed = events.select("event_id", parsed_json(col).alias("__v")).filter(
        F.expr("schema_of_variant(__v)").startswith("OBJECT"))
    items = parsed.select("event_id", F.posexplode(F.expr("try_variant_get(__v, '$.data', 'array<variant>')"))
                          .alias("__i", "__e"))

    def typed_string(path: str) -> Column:
        return F.when(F.expr(f"schema_of_variant(variant_get(__e, '{path}'))") == "STRING",
                      F.expr(f"variant_get(__e, '{path}', 'string')"))
    price = F.when(F.expr("schema_of_variant(variant_get(__e, '$.data.price'))").rlike(_NUMERIC),
                   F.expr("variant_get(__e, '$.data.price', 'double')"))
    return items.select(
        "event_id", (F.col("__i") + 1).cast("int").alias("entity_index"),
        typed_string("$.schema").alias("schema"), typed_string("$.data.experiment").alias("experiment"),
        typed_string("$.data.variant").alias("variant"), typed_string("$.data.sku").alias("sku"),
        price.alias("price"))
