"""Identity: device-to-user maps, user stitching and cross-device clusters.

Stitching gives every event of a device the device's last known user. Written as a
window over each device's whole history it sorts and buffers a shared device (one
kiosk may hold a tenth of all events) in one task; here the map is one grouped
``max_by`` (combined map-side) and events are stitched by joining it back, which AQE
splits when a device's partition is skewed. The map is kept as its own table so a
new login re-attributes history by a join, without rewriting events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.web import event_time


def identity_map(events: DataFrame, device_key: str = "domain_userid", user_col: str = "user_id",
                 count_users: bool = False, with_event: bool = False) -> DataFrame:
    """Latest non-NULL user per device key by (event time, event id), with when it was seen.

    ``with_event`` adds the id of the event it was seen in, which settles equal times when maps are merged.
    """
    t = event_time()
    rows = events.filter(F.col(device_key).isNotNull() & F.col(user_col).isNotNull())
    aggs = [F.max_by(F.struct(F.col(user_col).alias("user_id"), t.alias("mapped_at"), "event_id"),
                     F.struct(t, F.col("event_id"))).alias("m")]
    if count_users:
        aggs.append(F.count_distinct(user_col).alias("users"))
    out = rows.groupBy(device_key).agg(*aggs)
    cols = [device_key, "m.user_id", "m.mapped_at"] + (["users"] if count_users else []) + (["m.event_id"] if with_event else [])
    return out.select(*cols)


def merge_identity_maps(previous: DataFrame | None, latest: DataFrame, device_key: str = "domain_userid",
                        tie: str | None = None) -> DataFrame:
    """Merge two maps keeping, per device, the mapping with the later ``mapped_at``.

    ``tie`` names a column that breaks equal times (such as the mapping event's id).
    Merging is idempotent: merging a map with itself or a replayed batch changes nothing.
    """
    if previous is None:
        return latest
    both = previous.unionByName(latest)
    order = [F.col("mapped_at")] + ([F.col(tie)] if tie else []) + [F.col("user_id")]
    value_cols = [c for c in latest.columns if c != device_key]
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order))
    return both.groupBy(device_key).agg(best.alias("m")).select(device_key, *[f"m.{c}" for c in value_cols])


def identity_history(events: DataFrame, device_key: str = "domain_userid", user_col: str = "user_id") -> DataFrame:
    """The device-to-user map of every day: one row per device and unbroken span of days with one user.

    ``valid_to`` is the span's last day, NULL while it is open. A day counts by its last event by
    (event time, event id), so a user replaced within the day leaves no row.
    """
    t = event_time()
    daily = events.filter(F.col(device_key).isNotNull() & F.col(user_col).isNotNull()) \
        .groupBy(device_key, F.to_date(t).alias("day")) \
        .agg(F.max_by(F.col(user_col), F.struct(t, F.col("event_id"))).alias("user_id"))
    # at most one row per device and day reaches the windows
    device = Window.partitionBy(device_key).orderBy("day")
    starts = daily.withColumn("__before", F.lag("user_id").over(device)) \
        .filter(F.col("__before").isNull() | (F.col("__before") != F.col("user_id")))
    return starts.select(device_key, F.col("day").alias("valid_from"),
                         F.date_sub(F.lead("day").over(device), 1).alias("valid_to"), "user_id")


def stitch_users(events: DataFrame, identity: DataFrame, device_key: str = "domain_userid") -> DataFrame:
    """Events of known devices with ``stitched_user_id`` and ``attributed_user_id``."""
    ids = identity.select(F.col(device_key).alias("__d"), F.col("user_id").alias("stitched_user_id"))
    rows = events.filter(F.col(device_key).isNotNull())
    j = rows.join(ids, rows[device_key] == ids["__d"], "left").drop("__d")
    return j.withColumn("attributed_user_id", F.coalesce(F.col("stitched_user_id"), F.col(device_key)))


def connected_components(edges: DataFrame, checkpoint=None) -> DataFrame:
    """Connected components of an undirected graph given as ``(src, dst)`` edges of any ordered type.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set stops changing;
    every node ends linked to the least node of its component. Each round is a few
    joins and aggregations over edges, so no component is gathered in one task, and
    the edge set is checkpointed each round so the plan does not grow with the rounds.
    Returns ``(node, component)`` for every node that appears in an edge.
    """
    save = checkpoint or (lambda df: df.checkpoint())
    u, v = F.col("u"), F.col("v")
    # each edge is kept once, from its larger to its smaller node
    e = save(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).filter(u != v).distinct())
    before = None
    while True:
        state = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # large star: link each larger neighbour to the least node of the neighbourhood
        both = e.unionByName(e.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").filter(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        # small star: link the node and its smaller neighbours to the least of them
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(v.alias("u"), F.col("m").alias("v")).unionByName(low.select("u", F.col("m").alias("v")))
        e = save(small.filter(u != v).distinct())
    comp = e.groupBy("u").agg(F.min("v").alias("component"))
    roots = e.select(v.alias("node")).distinct()
    return comp.select(u.alias("node"), "component").unionByName(roots.select("node", F.col("node").alias("component")))


def device_clusters(events: DataFrame, device_key: str = "domain_userid", user_col: str = "user_id",
                    checkpoint=None) -> DataFrame:
    """Each device's cluster: devices linked through users who logged in on them.

    Nodes are prefixed ('d:' devices, 'u:' users) so both share one string space, in
    which the least member of a cluster with a device is its least device.
    """
    dev = F.concat(F.lit("d:"), F.col(device_key))
    usr = F.concat(F.lit("u:"), F.col(user_col))
    links = events.filter(F.col(device_key).isNotNull() & F.col(user_col).isNotNull()) \
        .select(dev.alias("src"), usr.alias("dst")).distinct()
    comps = connected_components(links, checkpoint)
    devices = events.filter(F.col(device_key).isNotNull()).select(F.col(device_key).alias("device")).distinct()
    users = links.select(F.col("dst").alias("node")).distinct()
    dnode = devices.withColumn("node", F.concat(F.lit("d:"), F.col("device")))
    withc = dnode.join(comps, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = withc.groupBy("component").agg(F.min("device").alias("cluster_id"),
                                           F.count(F.lit(1)).alias("devices"))
    ucount = users.join(comps, "node").groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    out = withc.join(sizes, "component").join(ucount, "component", "left")
    return out.select(F.col("device").alias(device_key), "cluster_id", "devices",
                      F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"))
