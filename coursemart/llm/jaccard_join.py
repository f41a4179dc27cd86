"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one node, so extra copies add no comparisons.
2. Nodes are shuffled by band hash. Buckets that share a node form a cluster.
3. Each cluster is partitioned into blocks of bounded size. Each block is verified, on full n-gram
   sets, against itself and every block it shares a bucket with. Each such block pair is a tile.

Step 3 would be quadratic for a hot bucket, so two exact linear passes first prune each multi-block
cluster. Texts that only share a passage are dropped, because too many of their n-grams are unique
to them. Near-duplicates close to the cluster's centre form its core, whose pairs need no
verification because Jaccard distance satisfies the triangle inequality.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    unhex,
)

from coursemart.llm.documents import (
    document_key,
    deduplicate_documents,
    semi_join_documents,
    prefilter_by_keys,
    anti_join_documents,
)
from coursemart.llm.minhash import Banding
from coursemart.llm.tiles import (
    make_arrow_task,
    count_own_ngrams,
    deal_ngrams,
    join_tiles,
    verify_tile,
)
from coursemart.llm.workers import model_column
from coursemart.operators.joins import join_totals, stack
from coursemart.operators.networks import connected_components
from coursemart.operators.running import deduplicate_by_key
from coursemart.session import get_shuffle_partitions
from coursemart.sources.scratch import materialize, staged

BLOCK_BYTES = 3 << 20

_MIN_BLOCK_TEXTS = 128


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with its size `n` and minimum node `low`."""
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("node").alias("low"), count("*").alias("n")
    )
    return join_totals(postings, bucket_stats.filter("n > 1"), "bucket")


def _cluster_candidates(postings: DataFrame) -> DataFrame:
    """Return each `node` with its cluster `root` and the total size of its buckets (`company`).

    A node has at most one bucket per band and connects the minimum nodes of those buckets.
    Connected components therefore run on the minimum nodes only, and most clusters skip that step.
    """
    node_stats = materialize(
        postings.groupBy("node").agg(
            collect_set("low").alias("lows"),
            F.min("low").alias("low"),
            F.sum("n").alias("company"),
        )
    )
    edges = node_stats.selectExpr("explode(lows) AS high", "low").filter("high > low")
    roots = connected_components(edges).toDF("low", "root")
    return node_stats.join(roots, "low", "left").selectExpr(
        "node", "company", "nvl(root, low) AS root"
    )


def _merge_tile_components(verified: DataFrame, max_task_rows: int) -> DataFrame:
    """Merge tile results into a `links` count and component `root` for each linked `node`.

    Components never span clusters. A cluster with up to `max_task_rows` result rows is merged in
    a single task; larger clusters use distributed connected components.
    """
    counts = verified.filter("split").groupBy("root").count()
    large_clusters = materialize(
        counts.filter(col("count") > max_task_rows).select("root")
    )
    merged = (
        verified.filter("split")
        .join(large_clusters, "root", "left_anti")
        .groupBy("root")
        .applyInArrow(make_arrow_task(join_tiles), "node long, links long, low long")
    )
    parts = [verified.filter("NOT split"), merged]
    if not large_clusters.isEmpty():
        unmerged = verified.join(large_clusters, "root", "left_semi")
        edges = unmerged.filter("node > low").selectExpr("node AS high", "low")
        parts += [unmerged, connected_components(edges).toDF("node", "low")]
    by_node = stack(parts).groupBy("node")
    return by_node.agg(F.sum("links").alias("links"), F.min("low").alias("root"))


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each node to its `text`, prefiltering the documents to reduce the shuffle."""
    texts = prefilter_by_keys(docs, nodes).select(
        document_key(), make_valid_utf8("text")
    )
    return texts.toDF("doc", "text").dropDuplicates(["doc"]).join(nodes, "doc")


def _find_candidate_blocks(assignments: DataFrame, postings: DataFrame) -> DataFrame:
    """List the candidate blocks for each `doc` in a split cluster, skipping core-to-core pairs."""
    block_postings = postings.join(
        assignments.filter("split").select("node", "doc", "block", "core"), "node"
    )
    bucket_blocks = (
        block_postings.withColumn(
            "core", expr("explode(if(core, array(false), array(false, true)))")
        )
        .groupBy("bucket", "core")
        .agg(sort_array(collect_set("block")).alias("met"))
    )
    return (
        join_totals(block_postings, bucket_blocks, ["bucket", "core"])
        .groupBy("doc")
        .agg(array_distinct(flatten(collect_set("met"))).alias("partners"))
    )


def _infer_core_links(assignments: DataFrame) -> DataFrame:
    """Derive the verification results for all pairs within each core without comparing them."""
    cores = assignments.filter("core")
    totals = cores.groupBy("root").agg(
        F.min("node").alias("low"), F.sum("copies").alias("total")
    )
    return join_totals(cores, totals, "root").selectExpr(
        "root", "split", "node", "total - copies AS links", "low"
    )


def _select_representatives(linked: DataFrame) -> DataFrame:
    representative = expr("min_by(doc, struct(doc.doc_id IS NULL, doc)) AS leader")
    return linked.groupBy("root").agg(representative)


@dataclass(frozen=True)
class JaccardJoin:
    """Groups documents into near-duplicate classes: connected components of the similarity graph.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Pairs
    with a similarity of at least `threshold` are linked. A pair exactly at the threshold is found
    with probability `recall`, more similar pairs with higher probability, and there are no false
    positives. N-grams are compared by their 64-bit hashes.

    A text with fewer than `n` words is a single n-gram. Identical texts, including empty ones, are
    always linked; null texts never are. Texts are not truncated. Duplicate rows count as exact
    copies, rows that share an id are distinguished by their text, and empty input returns no rows.
    Only `doc_id` and `text` are read.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 160
    block_texts: int = 1024
    task_results: int = 1_000_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` (the minimum id in its class) and `n_links`."""
        sketches = self._sketched(docs)
        linked = self._linked(docs, sketches, core_similarity=(1 + self.threshold) / 2)
        return (
            sketches.select("doc")
            .join(
                join_totals(linked, _select_representatives(linked), "root"),
                "doc",
                "left",
            )
            .selectExpr(
                "doc.doc_id",
                "coalesce(leader.doc_id, doc.doc_id) AS class_id",
                "nvl(n_links, 0) AS n_links",
            )
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id (nulls last) from each class, unchanged."""
        # Link counts are not needed here, so any node linked to the centre can join the core.
        linked = self._linked(
            docs, self._sketched(docs), core_similarity=self.threshold
        )
        representative_keys = materialize(
            _select_representatives(linked).select(col("leader").alias("doc"))
        )
        return anti_join_documents(docs, linked).union(
            deduplicate_documents(semi_join_documents(docs, representative_keys))
        )

    def _sketched(self, docs: DataFrame) -> DataFrame:
        banding = Banding.for_recall(
            self.n, self.threshold, self.recall, self.max_hashes
        )
        sketch = model_column(
            docs.sparkSession, banding, "n_grams long, buckets array<long>"
        )
        sketches = docs.select(
            document_key().alias("doc"),
            unhex(md5("text")).alias("digest"),
            octet_length("text").alias("size"),
            sketch.alias("sketch"),
        )
        return materialize(sketches.select("doc", "digest", "size", "sketch.*"))

    def _linked(
        self, docs: DataFrame, sketches: DataFrame, core_similarity: float
    ) -> DataFrame:
        """Return each linked `doc` with its link count and the `root` of its class."""
        first_exprs = [
            first(name).alias(name) for name in ("size", "n_grams", "buckets")
        ]
        nodes = materialize(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc").alias("doc"), count("*").alias("copies"), *first_exprs)
            .withColumn("node", monotonically_increasing_id())
        )
        postings = materialize(_find_shared_buckets(nodes))
        clustered = materialize(
            _cluster_candidates(postings).join(nodes.drop("buckets"), "node")
        )
        assignments = self._dealt(
            clustered.withColumns({"core": lit(False), "split": lit(False)})
        )
        if not assignments.filter("split").isEmpty():
            assignments = self._thinned(assignments, postings, docs, core_similarity)
        tiles = (
            _with_texts(assignments, docs)
            .join(_find_candidate_blocks(assignments, postings), "doc", "left")
            .withColumn("met", expr("explode(if(split, partners, array(block)))"))
        )
        verified = materialize(
            self._verified(tiles, self.threshold).union(_infer_core_links(assignments))
        )

        linked_nodes = (
            nodes.join(
                _merge_tile_components(verified, self.task_results), "node", "left"
            )
            .selectExpr(
                "digest",
                "coalesce(root, node) AS root",
                "nvl(links, 0) + copies - 1 AS n_links",
            )
            .filter("n_links > 0")
        )
        linked = (
            sketches.select("doc", "digest").distinct().join(linked_nodes, "digest")
        )
        return materialize(linked.drop("digest"))

    def _dealt(self, nodes: DataFrame) -> DataFrame:
        """Hash-partition each cluster into blocks. Core blocks get negative ids.

        A cluster already marked `split` gets extra blocks if its tiles would leave tasks idle.
        """
        target_blocks = math.sqrt(2 * get_shuffle_partitions(nodes.sparkSession))
        parallel_blocks = least(
            count_if("split") / _MIN_BLOCK_TEXTS, lit(target_blocks)
        )
        required_blocks = greatest(
            count("*") / self.block_texts, F.sum("size") / BLOCK_BYTES, parallel_blocks
        )
        block_counts = nodes.groupBy("root", "core").agg(
            ceil(required_blocks).alias("blocks")
        )
        is_split = expr("split OR blocks > 1")
        block = expr("pmod(xxhash64(digest), blocks) - if(core, blocks, 0)")
        with_block_counts = join_totals(
            nodes.drop("blocks"), block_counts, ["root", "core"]
        )
        return materialize(
            with_block_counts.withColumns({"block": block, "split": is_split})
        )

    def _thinned(
        self,
        assignments: DataFrame,
        postings: DataFrame,
        docs: DataFrame,
        core_similarity: float,
    ) -> DataFrame:
        """Prune nodes that cannot reach the threshold, then reassign blocks with cores separate."""
        with staged(_with_texts(assignments.filter("split"), docs)) as split_nodes:
            unique_counts = (
                split_nodes.groupBy("root", "block")
                .applyInArrow(
                    make_arrow_task(deal_ngrams, self.n),
                    "root long, lane long, grams array<long>, nodes array<long>",
                )
                .groupBy("root", "lane")
                .applyInArrow(make_arrow_task(count_own_ngrams), "node long, own long")
            )
            centres = (
                deduplicate_by_key(
                    split_nodes, "root", max_by, struct("company", "digest")
                )
                .withColumn("met", expr("explode(sequence(0, blocks - 1))"))
                .withColumn("block", lit(-1))
            )
            tiles = stack([centres, split_nodes.withColumn("met", lit(-1))])
            cores = self._verified(tiles, core_similarity).selectExpr(
                "node", "true AS core"
            )
            node_stats = (
                stack([unique_counts, cores])
                .groupBy("node")
                .agg(F.sum("own").alias("own"), bool_or("core").alias("core"))
            )
            remaining = (
                assignments.drop("core")
                .join(node_stats, "node", "left")
                .fillna({"own": 0, "core": False})
                .filter(expr("(n_grams - own) / n_grams") >= self.threshold)
            )
            return self._dealt(materialize(remaining))

    def _verified(self, tiles: DataFrame, threshold: float) -> DataFrame:
        return (
            tiles.select("root", "split", "node", "copies", "block", "met", "text")
            .groupBy("root", least("block", "met"), greatest("block", "met"))
            .applyInArrow(
                make_arrow_task(verify_tile, self.n, threshold),
                "root long, split boolean, node long, links long, low long",
            )
        )
