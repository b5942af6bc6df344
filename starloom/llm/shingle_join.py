"""Join documents whose word-shingle sets have a high Jaccard similarity, exactly.

The method is a token-group matrix: similar documents form groups, each group
keeps the union of its members' shingles, and a document is compared with a
group's members only if it shares enough shingles with that union to reach the
threshold with any of them.

Three exact reductions come first, so that groups of copies and passages that
many documents share stay cheap:

1. Equal sets are one set.
2. A set that may miss at most ``a`` of its shingles in a partner has too few
   partners if more than ``a`` of the shingles it is tested on occur in no other
   set.  Most documents end here.
3. Sets next to each other in a few similarity orders are compared directly in
   short runs.  What they link is already one component; the matrix then only
   looks for links between different components, rarest shingles first.

The result names each document's component; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shingles import mixed, shingle_sets
from starloom.llm.vectors import small_batches, smallest_reachable
from starloom.operators.graph import connected_components
from starloom.session import stored

#: Similarity orders tried in step 3, and the hashes that make up each order.
_ORDERS, _KEYS = 3, 3
#: Longest run of sets compared with each other, in sets and in shingles.
_RUN_SETS, _RUN_SHINGLES = 64, 100_000
#: Sets compared with one copy of a group's members.
_ASKING = 1000


def _least(size, percent: int):
    """Shingles that a set must share with any set it links to."""
    return -(-percent * size // 100)


def _spare(missing: int, percent: int) -> int:
    """Tested shingles beyond the first ``missing`` + 1; as many more must recur.

    A shared shingle only counts if the partner tests it as well.  A smaller partner
    has fewer to spare, so more than half of ``missing`` would lose links, and so
    would any at low similarities.
    """
    return missing // 2 if percent >= 50 else 0


def _summaries(documents: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: set size, fingerprint, the lowest hashes to test and how many of them must recur."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            size, prints, head, recur = [], ([], []), [], []
            for s in shingle_sets(batch.column(1), words):
                missing = len(s) - _least(len(s), percent)
                tested = s[: missing + 1 + _spare(missing, percent)]
                size.append(len(s))
                bits = s.view(np.uint64)
                prints[0].append(int(mixed(bits).sum(dtype=np.uint64).view(np.int64)))
                prints[1].append(int(mixed(bits + np.uint64(99)).sum(dtype=np.uint64).view(np.int64)))
                head.append(tested)
                recur.append(len(tested) - missing)
            ends = np.concatenate(([0], np.cumsum([len(h) for h in head]))).astype(np.int32)
            heads = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*head, np.zeros(0, np.int64)]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(prints[0], pa.int64()), pa.array(prints[1], pa.int64()), heads, pa.array(recur, pa.int32())],
                ["id", "size", "print", "print2", "head", "recur"],
            )

    schema = "id long, size long, print long, print2 long, head array<long>, recur int"
    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(summarise, schema)


def _full_sets(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Whole shingle sets with the minimum hashes that place them in the similarity orders."""
    factors = np.random.default_rng(7).integers(1, 2**62, _ORDERS * _KEYS, np.uint64) * np.uint64(2) + np.uint64(1)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, keys = [], []
            for s in shingle_sets(batch.column(1), words):
                tokens.append(s)
                bits = s.view(np.uint64)
                keys.append([int(mixed(bits * f).min().view(np.int64)) if len(s) else 0 for f in factors])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))], ["id", "tokens", "keys"]
            )

    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        expand, "id long, tokens array<long>, keys array<long>"
    )


def _runs(batches: Iterator[pa.RecordBatch], tokens: str) -> Iterator[list[dict]]:
    """Cut a task's sorted rows into runs of bounded size."""
    run: list[dict] = []
    held = 0
    for batch in batches:
        others = [n for n in batch.schema.names if n != tokens]
        sets = batch.column(batch.schema.names.index(tokens))
        for row, own in zip(batch.select(others).to_pylist(), sets):
            row[tokens] = np.asarray(own.values)
            if run and (len(run) == _RUN_SETS or held + len(row[tokens]) > _RUN_SHINGLES):
                yield run
                run, held = [], 0
            run.append(row)
            held += len(row[tokens])
    if run:
        yield run


def _sorted_tasks(sets: DataFrame, by: list[str], count: int) -> DataFrame:
    """Sort ``count`` sets across tasks that hold at least some 16 full runs each.

    Joining neighbouring sorted partitions keeps runs full however many shuffle
    partitions the session uses.
    """
    ordered = sets.repartitionByRange(*by).sortWithinPartitions(*by)
    return ordered.coalesce(max(1, count // (16 * _RUN_SETS)))


def _neighbour_links(sets: DataFrame, count: int, order: int, percent: int) -> DataFrame:
    """Links between sets that lie in one run of a similarity order."""
    keys = [F.get("keys", F.lit(order * _KEYS + i)) for i in range(_KEYS)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "tokens"):
            ids = np.array([r["id"] for r in run], np.int64)
            size = np.array([len(r["tokens"]) for r in run])
            values, column = np.unique(np.concatenate([r["tokens"] for r in run]), return_inverse=True)
            table = np.zeros((len(run), len(values)), np.float32)
            table[np.repeat(np.arange(len(run)), size), column] = 1
            common = table @ table.T
            linked = 100 * common >= percent * (size[:, None] + size[None] - common)
            pairs = np.nonzero(np.triu(linked, 1))
            label = smallest_reachable(ids, [pairs])
            moved = label != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(label[moved])], ["u", "v"])

    columns = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    ranged = sets.select("id", "tokens", *columns)
    by = [f"k{i}" for i in range(_KEYS)] + ["id"]
    return _sorted_tasks(ranged, by, count).mapInArrow(link, "u long, v long")


def _open_sets(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Sets that may still link to another component, with the shingles to look them up by.

    Only shingles found in two components matter.  ``probe`` holds the rarest of
    them: a partner shares at least one, as it misses too few for all.  Of two
    partners, the one that is not longer has a shared one among its ``near`` ones.
    """
    own = sets.join(components, "id", "left").select(
        "id", "tokens", F.col("keys").alias("keys"), F.coalesce("component", "id").alias("component"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )
    spread = own.select("id", "component", F.explode("tokens").alias("t"))
    shared = spread.groupBy("t").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count(F.lit(1)).alias("n")
    ).where("a < b").select("t", "n")
    found = spread.join(shared, "t").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "t"))).alias("shared"))
    least = F.expr(f"cast((size(tokens) * {percent}L + 99) div 100 as int)")
    # A partner that is not shorter must share even more: 2p / (1 + p) of this set.
    more = F.expr(f"cast((size(tokens) * {2 * percent}L + {99 + percent}) div {100 + percent} as int)")
    rest = own.join(found, "id").where(F.size("shared") >= least).withColumn("near", F.size("shared") - more)
    probe = F.transform(
        F.slice("shared", F.lit(1), F.size("shared") - least + 1),
        lambda s, i: F.struct(s["t"].alias("t"), (i <= F.col("near")).alias("near")),
    )
    return rest.select("id", "tokens", "keys", "component", "members", probe.alias("probe"))


def _matrix_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between components, found through groups of similar sets and the unions of their shingles."""
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "tokens"):
            top = max((r["members"], r["component"]) for r in run)
            near = sorted({p["t"] for r in run for p in r["probe"] if p["near"]})
            whole = top[0] > 1 and all(r["component"] == top[1] for r in run)
            yield pa.RecordBatch.from_pylist([{
                "group": run[0]["id"], "block": f"{'c' if whole else 'g'}{top[1] if whole else run[0]['id']}", "members": top[0], "component": top[1],
                "near": near, "far": sorted({p["t"] for r in run for p in r["probe"]}.difference(near)),
                "ids": [r["id"] for r in run],
            }], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("group", pa.int64()), ("block", pa.string()), ("members", pa.int64()), ("component", pa.int64()), ("near", longs), ("far", longs), ("ids", longs)])
    # Members of one large component lie together; single sets lie by similarity.
    ordered = sets.select(
        "*", F.when(F.col("members") > 1, F.col("component")).otherwise(-1).alias("k"),
        F.get("keys", F.lit(0)).alias("k0"), F.get("keys", F.lit(1)).alias("k1"),
    )
    by = ["k", "k0", "k1", "id"]
    groups = stored(_sorted_tasks(ordered, by, sets.count()).select(
        "id", "component", "members", "probe", "tokens"
    ).mapInArrow(
        group, "group long, block string, members long, component long, near array<long>, far array<long>, ids array<long>"
    ))
    # Of two components, the smaller one asks.  All groups of one component answer as one
    # block first, so a large component costs one row per shingle, not one per group.
    top = F.struct("members", "component").alias("top")
    matrix = groups.select("block", top, F.explode("near").alias("t"), F.lit(True).alias("in_near")).union(
        groups.select("block", top, F.explode("far").alias("t"), F.lit(False).alias("in_near"))
    ).distinct()
    asking = sets.select("id", F.struct("members", "component").alias("own"), F.explode("probe").alias("p"))
    asking = asking.select("id", "own", "p.t", "p.near")
    qualified = asking.join(matrix, "t").where("own < top and (near or in_near)").select("id", "block").distinct()
    candidates = stored(qualified.join(groups.select("block", "group"), "block").select("id", "group"))
    return _opened_groups(sets, groups.select("group", "ids"), candidates, percent)


def _opened_groups(sets: DataFrame, groups: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Compare every asking set with the members of its candidate groups.

    A group's members travel once for every ``_ASKING`` sets that ask for it, not
    once for each, and lie in front of them in the sorted task.  A group that very
    many sets ask for is thus spread over tasks, and a task holds one group at a time.
    """
    parts = candidates.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _ASKING).cast("int").alias("parts"))
    members = groups.join(parts, "group").select("group", "parts", F.explode("ids").alias("id"))
    members = members.select("group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"), "id")
    asking = candidates.join(parts, "group").select(
        "group", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(True).alias("asks"), "id"
    )
    rows = members.union(asking).join(sets.select("id", "component", "tokens"), "id")
    by = ["group", "part"]
    ordered = rows.select(*by, "asks", "id", "component", "tokens").repartition(*by).sortWithinPartitions(*by, "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, held, table = None, [], None
        for batch in batches:
            u, v = [], []
            *plain, sets_ = batch.columns
            for g, part, asks, id_, component, tokens in zip(*(c.to_pylist() for c in plain), sets_):
                mine = np.asarray(tokens.values)
                if (g, part) != opened:
                    opened, held, table = (g, part), [], None
                if not asks:
                    held.append((id_, component, mine.copy()))
                    continue
                if table is None:
                    ids, components = (np.array(x, np.int64) for x in list(zip(*held))[:2])
                    sizes = np.array([len(m) for *_, m in held])
                    union, column = np.unique(np.concatenate([m for *_, m in held]), return_inverse=True)
                    table = np.zeros((len(union), len(held)), bool)
                    table[column, np.repeat(np.arange(len(held)), sizes)] = True
                at = np.minimum(np.searchsorted(union, mine), len(union) - 1)
                at = at[union[at] == mine]
                if len(at) < _least(len(mine), percent):
                    continue
                common = table[at].sum(axis=0)
                linked = (components != component) & (100 * common >= percent * (len(mine) + sizes - common))
                v.extend(ids[linked].tolist())
                u.extend([id_] * int(linked.sum()))
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    return ordered.mapInArrow(compare, "u long, v long")


def similar_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns per row ``key``, ``n_shingles`` (size of its set of ``words``-word
    shingles) and ``component_id`` (smallest key reachable through links, its own
    included).  Words are runs without ASCII white space, A-Z in lower case.
    Shorter texts count as one shingle; NULL and blank texts link with nothing.
    Every row stays, also with a repeated key, which names one document: what any
    of its rows links to, all of them do.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    summaries = stored(_summaries(documents, key, text, words, percent))
    # 1. One set for all equal ones.
    prints = ["size", "print", "print2"]
    firsts = summaries.where("size > 0").groupBy(*prints).agg(F.min("id").alias("first"))
    copies = summaries.where("size > 0").select("id", *prints).join(firsts, prints).select("id", "first")
    # 2. Sets with enough shingles that occur in other sets too.
    tested = summaries.select("id", "print", F.explode("head").alias("t"))
    recurring = tested.groupBy("t").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b").select("t")
    counted = tested.join(recurring, "t").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    likely = stored(
        summaries.select("id", "recur").join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
        .join(counted, "id").where("n >= recur").select("id").distinct()
    )
    chosen = documents.join(likely, F.col(key) == F.col("id"), "left_semi")
    sets = stored(_full_sets(chosen, key, text, words))
    # 3. Neighbours in similarity orders, then the matrix between what they leave apart.
    count = sets.count()
    near = _neighbour_links(sets, count, 0, percent)
    for order in range(1, _ORDERS):
        near = near.union(_neighbour_links(sets, count, order, percent))
    near = stored(near)
    labels = connected_components(near, "u", "v").select(F.col("node").alias("id"), "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    open_sets = stored(_open_sets(sets, labels.join(sizes, "component"), percent))
    links = near.union(_matrix_links(open_sets, percent)).union(copies.where("id <> first"))
    components = connected_components(links, "u", "v").select(F.col("node").alias("id"), "component")
    return summaries.select("id", "size").join(components, "id", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
