"""Web model jobs: clean events, page views, sessions, visitors, channels, identity, attribution."""

from __future__ import annotations

import hashlib
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.business_time import elapsed, hour_index
from martwright.operators import attribution as attr
from martwright.operators import entities as ent
from martwright.operators import identity as ident
from martwright.operators import quality as q
from martwright.operators import web
from martwright.operators.relational import top_k
from martwright.operators.sequence import ordered_scan
from martwright.session import new_run_dir, use_utc
from martwright.sources.catalog import read_source
from martwright.sources.tables import materialize_table, write_clustered

# Referrer hosts mapped to acquisition channels; other sessions fall back to their medium.
DEFAULT_CHANNEL_MAPPING = {
    "search.findly.example": "Search",
    "www.lookup.test": "Search",
    "social.chirp.example": "Social",
    "m.friendlink.example": "Social",
    "mail.postbox.example": "Email",
}
SESSION_GAP_MINUTES = 30
TOP_PAGES = 10
HALF_LIFE_DAYS = 7.0


class WebModel:
    """The lazily built chain of web model frames over one pair of event sources."""

    def __init__(self, spark: SparkSession, events: DataFrame, context: DataFrame,
                 rules: web.WebRules = web.DEFAULT_WEB_RULES,
                 channel_mapping: dict[str, str] | None = None, stage_dir: str | None = None,
                 stage_kept: bool = False, columns: list[str] | None = None, stage_linked: bool = False):
        use_utc(spark)
        self.spark, self.events, self.context, self.rules = spark, events, context, rules
        self.mapping = DEFAULT_CHANNEL_MAPPING if channel_mapping is None else channel_mapping
        self._stage_dir = stage_dir
        self.stage_kept, self.stage_linked = stage_kept, stage_linked
        self.columns = columns

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate once to the run's shared folder and read it back.

        Several outputs reuse the same intermediates (kept events, clean events, page
        views, sessions); staging computes each once per run and cuts the lineage, so
        later steps scan a narrow table instead of re-running the chain.
        """
        if self._stage_dir is None:
            self._stage_dir = new_run_dir(self.spark, "web_model")
        path = f"{self._stage_dir}/stage/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @classmethod
    def from_sources(cls, spark: SparkSession, base: str, **kw) -> "WebModel":
        return cls(spark, read_source(spark, base, "web_events"), read_source(spark, base, "web_page_context"), **kw)

    @cached_property
    def dedup(self) -> DataFrame:
        events = self.events
        if "is_bot" in (self.columns or []):
            # flagged before the shuffle, which then carries no user agents; the digest still covers them
            events = web.flag_bots(web.with_row_digest(events), self.rules)
        return web.deduplicate_events(events, self.columns)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept events; staged when the job reads them twice (clean events and identity)."""
        kept = web.kept_events(self.dedup)
        return self.stage("kept_events", kept) if self.stage_kept else kept

    @cached_property
    def kept_timed(self) -> DataFrame:
        return web.with_event_time(self.kept)

    @cached_property
    def non_bot(self) -> DataFrame:
        return web.filter_bots(self.kept_timed, self.rules)

    @cached_property
    def linked(self) -> DataFrame:
        """Kept events with their page view and bot flag, written once for both clean events and identity."""
        return self.stage("linked_events", web.linked_events(self.kept, self.context, self.rules)
                          .drop("useragent", "user_ipaddress"))

    @cached_property
    def clean(self) -> DataFrame:
        cols = ["event_id", "event_name", "event_time", "page_view_id", *web.LANDING_COLUMNS,
                "pp_yoffset_max", "br_viewheight", "doc_height", "tr_total"]
        if self.stage_linked:
            clean = web.with_event_time(self.linked.filter("page_view_id is not null and not is_bot"))
            return clean.select(*[c for c in cols if c in clean.columns])
        clean = web.clean_events(self.kept, self.context, self.rules)
        return self.stage("clean_events", clean.select(*[c for c in cols if c in clean.columns]))

    @cached_property
    def pv_details(self) -> DataFrame:
        return self.stage("page_view_details", web.page_view_details(self.clean, self.rules))

    @cached_property
    def page_views(self) -> DataFrame:
        numbered = web.number_in_session(self.pv_details)
        return numbered.select(*[c for c in web.PAGE_VIEW_COLUMNS if c in numbered.columns])

    @cached_property
    def session_details(self) -> DataFrame:
        return self.stage("session_details", web.session_details(self.pv_details))

    @cached_property
    def sessions(self) -> DataFrame:
        return self.session_details.select(*[c for c in web.SESSION_COLUMNS if c in self.session_details.columns])

    @cached_property
    def users(self) -> DataFrame:
        return web.web_users(self.sessions)

    @cached_property
    def identity(self) -> DataFrame:
        return self.stage("identity_map", ident.identity_map(self.linked if self.stage_linked else self.kept))

    @cached_property
    def channel_sessions(self) -> DataFrame:
        return web.channel_sessions(self.session_details, self.identity)

    @cached_property
    def channels_daily(self) -> DataFrame:
        return web.channels_daily(self.channel_sessions)

    @cached_property
    def session_channels(self) -> DataFrame:
        return web.session_channels(self.sessions, self.mapping)

    @cached_property
    def conversions(self) -> DataFrame:
        return self.goal_conversions("transaction")

    def goal_conversions(self, goal: str) -> DataFrame:
        """The clean events named ``goal`` with the user they are attributed to."""
        conv = self.clean.filter(F.col("event_name") == goal)
        stitched = ident.stitch_users(conv, self.identity)
        return stitched.select(F.col("event_id").alias("conversion_id"),
                               F.col("attributed_user_id").alias("user"),
                               F.col("event_time").alias("converted_at")) \
            .unionByName(conv.filter(F.col("domain_userid").isNull()).select(
                F.col("event_id").alias("conversion_id"), F.lit(None).cast("string").alias("user"),
                F.col("event_time").alias("converted_at")))

    @cached_property
    def touches(self) -> DataFrame:
        ids = self.identity.select(F.col("domain_userid").alias("__d"), F.col("user_id").alias("__u"))
        s = web.with_channel(self.sessions, self.mapping)
        s = s.join(ids, s["domain_userid"] == ids["__d"], "left")
        return s.select(
            F.when(F.col("domain_userid").isNotNull(), F.coalesce(F.col("__u"), F.col("domain_userid"))).alias("user"),
            F.col("domain_sessionid").alias("touch_id"), F.col("session_start").alias("touch_at"), "channel")

    @cached_property
    def conversions_staged(self) -> DataFrame:
        return self.stage("conversions", self.conversions)

    @cached_property
    def assigned(self) -> DataFrame:
        return self.stage("assigned_touches", attr.assign_touches(self.touches, self.conversions_staged))


def write_by_day(channels: DataFrame, path: str) -> DataFrame:
    """Write daily channels in one folder per local date (readers filtering on a day prune the rest).

    Rows are dealt to tasks by day, which gives few files per day; a busy day, which can hold nearly a
    row per session, is split over several tasks by its measured size.
    """
    return materialize_table(channels.hint("rebalance", F.col("local_date")), path, partition_by=["local_date"])


VISITOR = ["domain_userid", "domain_sessionid"]
# What session rows show of their first event, and what their channel follows from.
SESSION_ATTRIBUTES = [*VISITOR, "page_url", "refr_medium", "refr_urlhost", "mkt_campaign"]
TOUCH_ATTRIBUTES = [*VISITOR, "refr_medium", "refr_urlhost"]


def _model(spark: SparkSession, base: str, attributes: list[str], stage_linked: bool = False) -> WebModel:
    """The model with what page views need of their events and the further ``attributes`` that a job reads.

    Events are shuffled by id, page view and session, so each attribute that nobody reads would be moved three times.
    """
    return WebModel.from_sources(spark, base, stage_linked=stage_linked,
                                 columns=[*web.PAGE_VIEW_EVENT_COLUMNS, *attributes])


def _whole_events(spark: SparkSession, base: str, stage_kept: bool = False) -> WebModel:
    """The model with all event columns, for jobs that write events or read their payloads."""
    return WebModel.from_sources(spark, base, stage_kept=stage_kept)


# ---------------------------------------------------------------- events

def deduplicated_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per event id; kept events and all copies of quarantined events are written as tables."""
    m = _whole_events(spark, base)
    run = new_run_dir(spark, "deduplicated_events")
    dedup = materialize_table(m.dedup.select("event_id", "copies", "first_collector_tstamp", "kept",
                                             F.when(F.col("kept"), F.col("row")).alias("row")),
                              f"{run}/resolved_events", ["kept"])
    materialize_table(web.quarantined_events(m.events, dedup), f"{run}/quarantined_events")
    return dedup.select("event_id", "copies", "first_collector_tstamp", "kept")


def events_with_page_view(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base, [])
    j = web.attach_page_context(m.kept, m.context)
    return web.with_event_time(j).select("event_id", "page_view_id", "event_name", "event_time")


def bot_filtered_events(spark: SparkSession, base: str) -> DataFrame:
    """Bot flag per kept event; the events are written once, with bots in a folder of their own."""
    m = _whole_events(spark, base)
    run = new_run_dir(spark, "bot_filtered_events")
    flagged = materialize_table(web.flag_bots(m.kept, m.rules), f"{run}/flagged_events", ["is_bot"])
    return flagged.select("event_id", "is_bot")


def event_tracking_check(spark: SparkSession, base: str) -> DataFrame:
    """Missing fields by event name; events are written once, incomplete ones in a folder of their own."""
    m = _whole_events(spark, base)
    run = new_run_dir(spark, "event_tracking_check")
    checked = materialize_table(web.with_missing_fields(m.kept, m.context), f"{run}/checked_events", ["complete"])
    return web.tracking_report(checked)


def conformed_event_columns(spark: SparkSession, base: str) -> DataFrame:
    return web.conform_columns(read_source(spark, base, "web_events"))


def shredded_contexts(spark: SparkSession, base: str) -> DataFrame:
    m = _whole_events(spark, base)
    run = new_run_dir(spark, "shredded_contexts")
    return materialize_table(web.shred_contexts(m.kept), f"{run}/event_entities")


def custom_schema_tables(spark: SparkSession, base: str) -> DataFrame:
    """The fields of every custom event and entity type; each type is written as a typed table of its own.

    Only the names and types of fields reach the driver. Records are stored in a folder for each type, so
    writing a table reads no other type's records.
    """
    m = WebModel.from_sources(spark, base, columns=["event_id", "unstruct_event", "contexts"])
    run = new_run_dir(spark, "custom_schema_tables")
    records = ent.custom_records(m.kept).withColumn("table", F.concat_ws("_", "origin", F.md5("schema")))
    records = materialize_table(records, f"{run}/records", ["table"])
    fields = materialize_table(ent.schema_fields(records), f"{run}/fields")
    by_table: dict[str, dict[str, str]] = {r[0]: {} for r in records.select("table").distinct().collect()}
    for f in fields.orderBy("field").collect():
        by_table[f"{f['origin']}_{hashlib.md5(f['schema'].encode()).hexdigest()}"][f["field"]] = f["type"]
    for table, types in by_table.items():
        materialize_table(ent.typed_table(records.filter(F.col("table") == table), types), f"{run}/tables/{table}")
    return fields


# ---------------------------------------------------------------- page views, sessions, visitors

def page_views(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base, [*VISITOR, "page_url"]).page_views


def page_view_times(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base, []).pv_details.select("page_view_id", "page_view_start", "page_view_end",
                                                 "time_engaged_in_s")


def scroll_depth(spark: SparkSession, base: str) -> DataFrame:
    return web.scroll_depth(_model(spark, base, []).clean)


def sessions(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base, SESSION_ATTRIBUTES).sessions


def web_users(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base, SESSION_ATTRIBUTES).users


def engaged_sessions(spark: SparkSession, base: str) -> DataFrame:
    return web.engaged_sessions(_model(spark, base, SESSION_ATTRIBUTES).sessions)


def session_index_check(spark: SparkSession, base: str) -> DataFrame:
    return q.session_index_check(read_source(spark, base, "web_events"))


def channels_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily channels, written laid out by local date and returned as written."""
    m = _model(spark, base, ["user_id", *web.LANDING_COLUMNS], stage_linked=True)
    run = new_run_dir(spark, "channels_daily")
    return write_by_day(m.channels_daily, f"{run}/channels_daily").select(*web.CHANNEL_DIMENSIONS,
                                                                          *web.CHANNEL_MEASURES)


def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How far sessions get: page view, form change, form submit, transaction, by landing page and day."""
    m = _model(spark, base, [*VISITOR, "page_url", "os_timezone"])
    return web.session_funnel(m.session_details, m.clean)


def channel_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and converting sessions by local day and acquisition channel."""
    m = _model(spark, base, [*TOUCH_ATTRIBUTES, "os_timezone", "tr_total"])
    return web.channel_revenue_daily(m.session_details, m.clean, m.mapping)


def session_channels(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base, SESSION_ATTRIBUTES).session_channels


def campaigns_daily(spark: SparkSession, base: str) -> DataFrame:
    return web.campaigns_daily(_model(spark, base, ["user_id", *VISITOR, "os_timezone", "mkt_source", "mkt_medium", "mkt_campaign"], stage_linked=True).channel_sessions)


def content_performance(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base, [*VISITOR, "page_urlhost", "page_urlpath"])
    return web.content_performance(m.pv_details, m.clean)


def top_pages(spark: SparkSession, base: str) -> DataFrame:
    pages = web.page_popularity(_model(spark, base, ["page_urlhost", "page_urlpath"]).pv_details)
    return top_k(pages, ["host", "path"], "views", TOP_PAGES).select("rank", "host", "path", "views")


def link_clicks(spark: SparkSession, base: str) -> DataFrame:
    return web.link_clicks(_whole_events(spark, base).non_bot)


def form_interactions(spark: SparkSession, base: str) -> DataFrame:
    return web.form_interactions(_whole_events(spark, base).non_bot)


def social_interactions(spark: SparkSession, base: str) -> DataFrame:
    return web.social_interactions(_whole_events(spark, base).non_bot)


def page_flows(spark: SparkSession, base: str) -> DataFrame:
    """Where visitors go next from each page, and how often they leave there."""
    return web.page_flows(_model(spark, base, ["domain_sessionid", "page_urlhost", "page_urlpath"]).pv_details)


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many visitors first seen in a week come back in each later week."""
    m = _model(spark, base, ["user_id", *VISITOR], stage_linked=True)
    return web.visitor_retention(m.sessions, m.identity)


VISITOR_SKETCH_LG_K = 14


def approx_daily_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors per day from an HLL sketch (DataSketches, lgK 14: about 0.8% error).

    The sketch keeps exact hash coupons while a day's visitors are few and switches to
    HLL registers as they grow, so small days are exact and large ones stay within a
    few standard errors (a fraction of a percent); sketches of days merge, so they can
    be stored and combined across refreshes.
    """
    ev = _model(spark, base, ["domain_userid"]).non_bot.filter(F.col("domain_userid").isNotNull())
    daily = ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("domain_userid", VISITOR_SKETCH_LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("events"))
    return daily.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate"), "events")


def approx_engaged_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of engaged seconds per session (rank error well under 1%)."""
    s = _model(spark, base, SESSION_ATTRIBUTES).sessions
    qs = [0.5, 0.9, 0.99]
    agg = s.agg(F.percentile_approx("time_engaged_in_s", qs, 10000).alias("v"), F.count(F.lit(1)).alias("n"))
    rows = F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.inline(rows), "n").select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value"),
        F.col("n").alias("sessions"))


# ---------------------------------------------------------------- identity

def identity_map(spark: SparkSession, base: str, earlier: DataFrame | None = None) -> DataFrame:
    """Device-to-user map written as a table laid out by device; an ``earlier`` map is merged into it."""
    m = _model(spark, base, ["user_id", "domain_userid"])
    run = new_run_dir(spark, "identity_map")
    return write_clustered(ident.merge_identity_maps(earlier, m.identity), f"{run}/identity_map", ["domain_userid"], [])


def identity_map_history(spark: SparkSession, base: str) -> DataFrame:
    """The device-to-user map as of each day, written as a table."""
    return refresh_identity_history(spark, read_source(spark, base, "web_events"))


def refresh_identity_history(spark: SparkSession, events: DataFrame, earlier: DataFrame | None = None,
                             collected: DataFrame | None = None) -> DataFrame:
    """Write the history of the map; with an ``earlier`` one, recompute only devices of ``collected`` events.

    ``events`` holds all events, the newly ``collected`` ones too. A device is recomputed from all of its
    events, so late events and late copies give the same history as a full build.
    """
    use_utc(spark)
    run = new_run_dir(spark, "identity_map_history")
    columns = ["event_id", "collector_tstamp", "derived_tstamp", "domain_userid", "user_id"]
    if earlier is None:
        kept = web.kept_events(web.deduplicate_events(events, columns))
        return materialize_table(ident.identity_history(kept), f"{run}/identity_map_history")
    copies = events.join(collected.select("event_id").distinct(), "event_id", "left_semi")
    devices = materialize_table(copies.select("domain_userid").filter("domain_userid is not null").distinct(),
                                f"{run}/devices")
    ids = events.join(devices, "domain_userid", "left_semi").select("event_id").distinct()
    kept = web.kept_events(web.deduplicate_events(events.join(ids, "event_id", "left_semi"), columns))
    fresh = ident.identity_history(kept.join(devices, "domain_userid", "left_semi"))
    return materialize_table(earlier.join(devices, "domain_userid", "left_anti").unionByName(fresh),
                             f"{run}/identity_map_history")


def ip_identity_map(spark: SparkSession, base: str) -> DataFrame:
    return ident.identity_map(_model(spark, base, ["user_id", "user_ipaddress"]).kept, device_key="user_ipaddress", count_users=True)


def stitched_user_ids(spark: SparkSession, base: str) -> DataFrame:
    m = WebModel.from_sources(spark, base, stage_kept=True, columns=[
        "event_id", "collector_tstamp", "derived_tstamp", "domain_userid", "user_id"])
    return ident.stitch_users(m.kept, m.identity).select(
        "event_id", "domain_userid", "user_id", "stitched_user_id", "attributed_user_id")


def stitched_page_views(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base, ["user_id", *VISITOR], stage_linked=True)
    s = ident.stitch_users(m.page_views.drop("user_id") if "user_id" in m.page_views.columns else m.page_views,
                           m.identity)
    return s.select("page_view_id", "domain_userid", "page_view_start",
                    F.col("stitched_user_id").alias("user_id"), "attributed_user_id")


def cross_device_identity_graph(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base, ["user_id", "domain_userid"])
    run = new_run_dir(spark, "cross_device_identity_graph")
    counter = count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{run}/edges-{next(counter)}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    devices = m.stage("logins", m.non_bot.select("domain_userid", "user_id").distinct())
    return ident.device_clusters(devices, checkpoint=save)


# ---------------------------------------------------------------- sequences

def event_gaps(spark: SparkSession, base: str) -> DataFrame:
    ev = _model(spark, base, ["domain_userid"]).kept_timed.filter(F.col("domain_userid").isNotNull()) \
        .select("event_id", "domain_userid", "event_time")
    s = ordered_scan(ev, ["domain_userid"], [F.col("event_time"), F.col("event_id")],
                     hour_index("event_time"), lag=["event_time"])
    return s.select("event_id", "domain_userid", "event_time",
                    elapsed("second", "prev_event_time", "event_time").alias("gap_s"))


def time_between_page_views(spark: SparkSession, base: str) -> DataFrame:
    pv = _model(spark, base, VISITOR).page_views.filter(F.col("domain_userid").isNotNull()) \
        .select("page_view_id", "domain_userid", "page_view_start")
    s = ordered_scan(pv, ["domain_userid"], [F.col("page_view_start"), F.col("page_view_id")],
                     hour_index("page_view_start"), lag=["page_view_start"])
    return s.select("page_view_id", "domain_userid", "page_view_start",
                    elapsed("second", "prev_page_view_start", "page_view_start")
                    .alias("time_between_page_views_in_s"))


def sessionize(events: DataFrame, key: str, ts: str, tie: str, gap_minutes: int) -> DataFrame:
    """Sessions by inactivity: a gap strictly longer than ``gap_minutes`` starts a new one."""
    order = [F.col(ts), F.col(tie)]
    bucket = hour_index(ts)
    s1 = ordered_scan(events, [key], order, bucket, lag=[ts])
    new = F.col(f"prev_{ts}").isNull() | (F.col(ts) > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col(f"prev_{ts}")))
    flagged = s1.withColumn("__new", new.cast("int")).withColumn("__start", F.when(new, F.col(ts))) \
        .drop(f"prev_{ts}")
    s2 = ordered_scan(flagged, [key], order, bucket, total=["__new"], peak=["__start"])
    return s2.withColumn("session_index", F.col("cum___new").cast("bigint")) \
        .withColumn("session_start", F.col("peak___start")) \
        .drop("__new", "__start", "cum___new", "peak___start")


def custom_sessions(spark: SparkSession, base: str) -> DataFrame:
    ev = _model(spark, base, ["domain_userid"]).clean.filter(F.col("domain_userid").isNotNull()) \
        .select("event_id", "domain_userid", "event_time")
    s = sessionize(ev, "domain_userid", "event_time", "event_id", SESSION_GAP_MINUTES)
    return s.select("event_id", "domain_userid", "session_index", "session_start")


# ---------------------------------------------------------------- attribution

def _single(spark: SparkSession, base: str, model: str) -> DataFrame:
    m = _model(spark, base, ["user_id", *TOUCH_ATTRIBUTES], stage_linked=True)
    out = attr.single_touch(m.assigned, m.conversions_staged, model)
    return out.select("conversion_id", F.col("user").alias("attributed_user_id"), "converted_at",
                      F.col("touch_id").alias("domain_sessionid"), "channel", "credit")


def first_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    return _single(spark, base, "first")


def last_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    return _single(spark, base, "last")


def _multi(spark: SparkSession, base: str, model: str) -> DataFrame:
    m = _model(spark, base, ["user_id", *TOUCH_ATTRIBUTES], stage_linked=True)
    out = attr.multi_touch(m.assigned, m.conversions_staged, model, HALF_LIFE_DAYS)
    return out.select("conversion_id", F.col("touch_id").alias("domain_sessionid"), "channel", "credit")


def linear_attribution(spark: SparkSession, base: str) -> DataFrame:
    return _multi(spark, base, "linear")


def time_decay_attribution(spark: SparkSession, base: str) -> DataFrame:
    return _multi(spark, base, "decay")


def markov_channel_attribution(spark: SparkSession, base: str) -> DataFrame:
    m = _model(spark, base, ["user_id", *TOUCH_ATTRIBUTES], stage_linked=True)
    return attr.markov_removal_effects(spark, m.assigned, m.conversions_staged, m.touches)


GOALS = ("transaction", "submit_form", "social_interaction")


def goal_attribution(spark: SparkSession, base: str, goals: tuple[str, ...] = GOALS) -> DataFrame:
    """Credit of each channel for each goal (an event name), with all models side by side."""
    m = _model(spark, base, ["user_id", *TOUCH_ATTRIBUTES], stage_linked=True)
    touches = m.stage("touches", m.touches)
    out = None
    for i, goal in enumerate(goals):
        conversions = m.stage(f"goal_conversions_{i}", m.goal_conversions(goal))
        assigned = attr.assign_touches(touches, conversions)
        credits = attr.channel_credits(assigned, conversions, HALF_LIFE_DAYS).select(F.lit(goal).alias("goal"), "*")
        out = credits if out is None else out.unionByName(credits)
    return out


def conversion_paths(spark: SparkSession, base: str) -> DataFrame:
    """The channel sequences that lead to conversions."""
    m = _model(spark, base, ["user_id", *TOUCH_ATTRIBUTES], stage_linked=True)
    return attr.conversion_paths(m.assigned, m.conversions_staged)


def experiment_results(spark: SparkSession, base: str) -> DataFrame:
    """Conversion of each experiment's variants, with the z-score against its other variants."""
    m = _whole_events(spark, base, stage_kept=True)
    shown = web.shred_contexts(m.kept).filter("experiment is not null and variant is not null") \
        .join(m.clean.select("event_id", "event_time", "domain_userid"), "event_id")
    exposures = ident.stitch_users(shown, m.identity).withColumnRenamed("attributed_user_id", "visitor")
    return attr.experiment_results(exposures, m.conversions)


# ---------------------------------------------------------------- the whole model

WEB_TABLES = ["page_views", "sessions", "web_users", "channels_daily"]


def write_web_model(m: WebModel, run: str) -> dict[str, DataFrame]:
    """Write quarantines and the four web tables; return the tables as written."""
    # the few ids of conflicts are stored first, so their size is known when whole events are joined to them
    resolved = web.deduplicate_events(m.events, ["event_id"]).filter("not kept").select("event_id", "kept")
    conflicts = m.stage("conflicts", resolved)
    materialize_table(web.quarantined_events(m.events, conflicts), f"{run}/quarantined_events")
    materialize_table(web.flag_bots(m.kept, m.rules).filter("is_bot").drop("is_bot"), f"{run}/bot_quarantine")
    out = {
        "page_views": materialize_table(m.page_views, f"{run}/page_views"),
        "sessions": materialize_table(m.sessions, f"{run}/sessions"),
        "web_users": materialize_table(m.users, f"{run}/web_users"),
        "channels_daily": write_by_day(m.channels_daily, f"{run}/channels_daily"),
    }
    return out


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def web_model_build(spark: SparkSession, base: str) -> DataFrame:
    m = _whole_events(spark, base, stage_kept=True)
    run = new_run_dir(spark, "web_model_build")
    return table_counts(spark, write_web_model(m, run))
