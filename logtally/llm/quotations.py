"""Link replies to the messages they quote, and order conversations by reply without the quotes.

Lines that start with ``>`` are quoted, one level per sign. Neighbouring lines of one level
form a passage; its words, in lower case and evenly spaced, are hashed. A quoted passage
whose hash equals that of a passage someone wrote unquoted, earlier in the same channel,
links the reply to that message. Everything is built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from logtally.llm.tables import stored

SLOT = 256
ATTRIBUTION = r"^\s*(On|Le|Am|El) .{0,200}(wrote|a écrit|schrieb|escribió)\s*:\s*$"


def passages(text: Column) -> Column:
    """The passages of a message in order: (level, body), level 0 being the sender's own words."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1), lambda line: ~line.rlike(ATTRIBUTION))
    marked = F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, r"^((?: {0,3}>)*)", 1), " ", "")).alias("level"),
        F.regexp_replace(line, r"^(?: {0,3}>)+ ?", "").alias("body")))

    def grouped(rows: Column) -> Column:
        last = F.size(rows) - 1
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.expr("cast(array() as array<int>)"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(rows, i)["level"] != F.get(rows, i - 1)["level"]))
        return F.transform(F.arrays_zip(starts.alias("a"), F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1)))
                                        .alias("b")),
                           lambda s: F.struct(F.get(rows, s["a"])["level"].alias("level"), F.array_join(
                               F.transform(F.slice(rows, s["a"] + 1, F.coalesce(s["b"], last + 1) - s["a"]),
                                           lambda r: r["body"]), "\n").alias("body")))

    return F.flatten(F.transform(F.array(marked), grouped))


def passage_hash(body: Column) -> Column:
    """A digest of a passage's words; null where it has none."""
    words = F.trim(F.regexp_replace(F.lower(body), r"[\s ]+", " "))
    return F.when(words != "", F.md5(words))


def reply_links(messages: DataFrame) -> DataFrame:
    """Give each message of ``messages`` its parent and its own words.

    ``messages`` has channel, position (its order of arrival in the channel) and text.
    Returns channel, position, parent and body. The parent is the position of the latest
    earlier message that holds the least deeply quoted passage known in the channel; null
    where nothing is quoted or known. ``body`` is the text without quotes and attribution
    lines, trimmed; empty for a null text. Rows with a null channel or position keep their
    body and have no parent. Repeated rows are kept, each with the same parent.
    """
    parsed = stored(messages.select("channel", "position", passages(F.col("text")).alias("passages"))
                    .withColumn("row", F.monotonically_increasing_id()), "passages")
    each = parsed.where("channel is not null and position is not null").select(
        "row", "channel", "position", F.explode("passages").alias("p")).select(
        "row", "channel", "position", F.col("p.level").alias("level"), passage_hash(F.col("p.body")).alias("hash")) \
        .where("hash is not null")
    written = each.where("level = 0").select("channel", "hash", F.col("position").alias("source")).distinct()
    quoted = each.where("level > 0")
    timeline = (written.select("channel", "hash", F.col("source").alias("position"), F.lit(None).cast("bigint").alias("row"),
                               F.lit(None).cast("int").alias("level"))
                .union(quoted.select("channel", "hash", "position", "row", "level")))
    parents = _latest_before(timeline).groupBy("row").agg(
        F.min(F.struct("level", (-F.col("source")).alias("later"))).alias("best")) \
        .select("row", (-F.col("best.later")).alias("parent"))
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    own = F.regexp_replace(own, r"^\s+|\s+$", "")
    return parsed.join(parents, "row", "left").select("channel", "position", "parent", own.alias("body"))


def _latest_before(timeline: DataFrame) -> DataFrame:
    """For each quotation, the latest earlier message with the same passage: (row, level, source).

    Positions are cut into slots of 256. A quotation takes the latest copy before it in its
    own slot, else the latest one of all slots before.
    """
    timeline = timeline.withColumn("slot", F.floor(F.col("position") / SLOT))
    copies = timeline.where("row is null").select("channel", "hash", "slot", F.col("position").alias("source"))
    asks = timeline.where("row is not null")
    earlier = Window.partitionBy("channel", "hash").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (timeline.groupBy("channel", "hash", "slot").agg(F.max(F.when(F.col("row").isNull(), F.col("position")))
                                                              .alias("last"))
              .select("channel", "hash", "slot", F.max("last").over(earlier).alias("before")))
    near = (asks.join(copies, ["channel", "hash", "slot"]).where("source < position")
            .groupBy("row", "level", "hash").agg(F.max("source").alias("near")))
    return (asks.join(before, ["channel", "hash", "slot"]).join(near, ["row", "level", "hash"], "left")
            .select("row", "level", F.coalesce("near", "before").alias("source")).where("source is not null"))


def _top_in_slot(rows: Column) -> Column:
    """Point each (position, up, depth) of one slot to its highest message within the slot, or to the first one outside.

    ``depth`` counts the replies up to there. Every round doubles the distance covered, so
    the rounds needed are the binary logarithm of a slot's size.
    """
    placed = F.transform(F.array(rows), lambda all_: F.transform(all_, lambda r: F.struct(
        r["position"].alias("position"), r["up"].alias("up"), r["depth"].alias("depth"),
        F.when(r["depth"] > 0, F.array_position(F.transform(all_, lambda o: o["position"]), r["up"]))
        .otherwise(F.lit(0)).cast("int").alias("at"))))[0]

    def doubled(reached: Column, _: Column) -> Column:
        return F.transform(reached, lambda r: F.when(r["at"] > 0, F.struct(
            r["position"].alias("position"), F.get(reached, r["at"] - 1)["up"].alias("up"),
            (r["depth"] + F.get(reached, r["at"] - 1)["depth"]).alias("depth"),
            F.get(reached, r["at"] - 1)["at"].alias("at"))).otherwise(r))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SLOT.bit_length() - 1)), placed, doubled)


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Messages as reply-ordered conversations without quotes.

    Returns channel, position, parent, conversation (the position of its first message),
    depth (replies between the two) and body. Sorting by channel, conversation, depth and
    position gives every message after the one it answers. See ``reply_links`` for odd rows.

    Replies are first followed within slots of neighbouring messages. Only the messages
    that replies of later slots lead to are then followed from slot to slot, so a long
    conversation costs little more per message than a short one.
    """
    links = stored(reply_links(messages), "replies")
    known = links.where("channel is not null and position is not null")
    slot = F.floor(F.col("position") / SLOT)
    local = stored(
        known.groupBy("channel", "position").agg(F.min("parent").alias("parent"))
        .groupBy("channel", slot.alias("slot")).agg(F.collect_list(F.struct(
            "position", F.coalesce("parent", "position").alias("up"),
            F.col("parent").isNotNull().cast("int").alias("depth"))).alias("rows"))
        .select("channel", "slot", F.explode(_top_in_slot(F.col("rows"))).alias("r"))
        .select("channel", "r.position", "r.up", "r.depth", (F.floor(F.col("r.up") / SLOT) != F.col("slot")).alias("moved")),
        "slots")
    gates = local.where("moved").select("channel", F.col("up").alias("position")).distinct()
    tree = stored(local.join(gates, ["channel", "position"], "left_semi"), "tree")
    while not tree.where("moved").isEmpty():
        above = tree.where("depth > 0").select("channel", F.col("position").alias("up"), F.col("up").alias("top"),
                                               F.col("depth").alias("more"))
        # Messages already under their conversation's first one are carried over as they are.
        raised = tree.where("moved").join(above, ["channel", "up"], "left").select(
            "channel", "position", F.coalesce("top", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("top").isNotNull().alias("moved"))
        tree = stored(raised.unionByName(tree.where("not moved")), "tree")
    tops = tree.where("depth > 0").select("channel", F.col("position").alias("up"), F.col("up").alias("top"),
                                          F.col("depth").alias("more"))
    placed = local.join(tops, ["channel", "up"], "left").select(
        "channel", "position", F.coalesce("top", "up").alias("conversation"),
        (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    return links.join(placed, ["channel", "position"], "left").select(
        "channel", "position", "parent", "conversation", F.coalesce("depth", F.lit(0)).alias("depth"), "body")
