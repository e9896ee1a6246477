"""The prefix trie of a table of conversations, for training on shared openings only once.

Identical conversations collapse into one weighted sequence first. Every node of the trie is a
prefix of some sequence, so its counts are sums over the sequences that run through it; no level
of the trie is walked. Turns are known by digests, so texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from coppice.session import cut_lineage

#: Ids that differ only in so many low bits are written into one text before end lists are hashed.
STRETCH_BITS = 10
#: A node with more than this share of all sequences below it is looked up by broadcast; there
#: can be no more such nodes than the share's inverse.
HOT_SHARE = 1 / 1000


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def conversation_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turns): every conversation's turns in order, as (digest, n_bytes) of each.

    A null turn number comes first; turns with equal numbers follow each other in a fixed order
    of their content. A null role or text is empty; ``n_bytes`` is the text's size in UTF-8. Rows
    without a conversation id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turns = rows.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.struct(
            F.col(turn_col).alias("turn"),
            _digest(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("digest"),
            F.octet_length(text).cast("long").alias("n_bytes")).alias("t"))
    return turns.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("t")),
        lambda t: F.struct(t["digest"].alias("digest"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def _sequences(conversations: DataFrame) -> DataFrame:
    """Distinct sequences: (conv_id, weight, ends_sha256, keys, sizes), by their smallest id.

    ``keys`` holds a digest of every prefix, the empty one first, and ``sizes`` the bytes of each
    prefix's last text. The ids that share a sequence are written out by stretches in parallel,
    then hashed in order as a stream, so a very common conversation is never held in memory.
    """
    start = F.array(_digest(F.lit("")))
    keyed = cut_lineage(conversations.select(
        "conv_id",
        F.aggregate("turns", start, lambda keys, t: F.concat(
            keys, F.array(_digest(F.element_at(keys, -1), t["digest"])))).alias("keys"),
        F.concat(F.array(F.lit(0).cast("long")), F.col("turns.n_bytes")).alias("sizes")))
    stretches = (keyed.groupBy(F.element_at("keys", -1).alias("key"), F.shiftright("conv_id", STRETCH_BITS).alias("stretch"))
                 .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
                 .select("key", "stretch", F.element_at("ids", 1).alias("conv_id"), F.size("ids").alias("n"),
                         F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, weight, ends = None, 0, 0, hashlib.sha256()
        for batch in batches:
            out = []
            for key, conv_id, n, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "conv_id", "n", "ids"))):
                if key != now:
                    if now is not None:
                        out.append((first, weight, ends.hexdigest()))
                    now, first, weight, ends = key, conv_id, 0, hashlib.sha256()
                else:
                    ends.update(b",")
                weight += n
                ends.update(ids.encode())
            yield _columns(out)
        if now is not None:
            yield _columns([(first, weight, ends.hexdigest())])

    def _columns(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
            ["conv_id", "weight", "ends_sha256"])

    ended = stretches.repartition("key").sortWithinPartitions("key", "stretch").mapInArrow(
        digests, "conv_id long, weight long, ends_sha256 string")
    return ended.join(keyed, "conv_id")


def _parents(tops: DataFrame, first: DataFrame) -> DataFrame:
    """(conv_id, parent_conv_id): for (conv_id, above), the smallest member of the node above.

    The few nodes that very many sequences branch off from, such as the root, are broadcast.
    """
    many = tops.count() * HOT_SHARE
    hot = (tops.groupBy("above").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > many)
           .join(first, F.col("above") == F.col("key")).select("above", F.col("first").alias("hot")))
    some = tops.join(F.broadcast(hot), "above", "left")
    rest = some.filter("hot is null").join(first, F.col("above") == F.col("key"))
    return some.filter("hot is not null").select("conv_id", F.col("hot").alias("parent_conv_id")).union(
        rest.select("conv_id", F.col("first").alias("parent_conv_id")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations (conv_id, turns) of ``conversation_turns``.

    A node is the sequence of a conversation's first ``depth`` turns. It is named by ``conv_id``,
    the smallest conversation that starts with it, and ``depth``; the root has depth 0.
    ``parent_conv_id`` names its parent (null for the root), ``n_convs`` counts the conversations
    that start with it, ``n_children`` its children and ``n_leaves`` the childless nodes in its
    subtree, itself included. ``saved_tokens`` is what storing shared turns once saves: over its
    subtree, the sum of (n_convs - 1) times the bytes of the node's last text. ``ends_sha256``
    hashes the comma-joined ids of the conversations that end here, in ascending order.

    Conversations without turns end at the root; an empty table gives no node. Ids must be
    distinct, as ``conversation_turns`` gives them.

    If a conversation is the smallest of one node on its path, it is so of all deeper ones. These
    nodes are attributed to it, so that sums over distinct nodes count each of them once.
    """
    sequences = cut_lineage(_sequences(conversations))
    prefixes = sequences.select("conv_id", F.posexplode("keys").alias("depth", "key"))
    first = cut_lineage(prefixes.groupBy("key").agg(F.min("conv_id").alias("first"), F.min("depth").alias("depth")))
    inner = sequences.select(F.explode(F.slice("keys", F.lit(1), F.size("keys") - 1)).alias("key")).distinct()
    leaves = (sequences.select("conv_id", F.element_at("keys", -1).alias("key"))
              .join(inner, "key", "left_anti").select("conv_id", F.lit(1).alias("leaf")))
    own = first.groupBy(F.col("first").alias("conv_id")).agg(F.min("depth").alias("top"))
    named = cut_lineage(sequences.join(own, "conv_id", "left").join(leaves, "conv_id", "left")
                        .withColumn("top", F.coalesce("top", F.size("keys"))))
    parents = _parents(named.filter("top > 0 and top < size(keys)").select(
        "conv_id", F.get("keys", F.col("top") - 1).alias("above")), first.select("key", "first"))

    last, at, top = F.size("keys") - 1, F.col("depth"), F.col("top")
    # bytes[d] sums the last texts of the sequence's prefixes from depth d on
    suffix = F.reverse(F.aggregate(
        F.reverse("sizes"), F.array().cast("array<long>"),
        lambda sums, x: F.concat(sums, F.array(x + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))))))
    through = named.join(parents, "conv_id", "left").withColumn("bytes", suffix).select(
        "conv_id", "weight", "top", "leaf", "parent_conv_id", "ends_sha256", "bytes", last.alias("last"),
        F.posexplode("keys").alias("depth", "key"))
    return through.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        F.min(F.when(at == top, F.col("parent_conv_id")).when(at > top, F.col("conv_id"))).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(((at < F.col("last")) & (at + 1 >= top)).cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0)).cast("long")).alias("n_leaves"),
        F.sum(F.col("weight") * F.get("bytes", at) - F.coalesce(F.get("bytes", F.greatest(at, top)), F.lit(0))).alias("saved_tokens"),
        F.coalesce(F.max(F.when(at == F.col("last"), F.col("ends_sha256"))), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    ).drop("key")
