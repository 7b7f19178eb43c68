"""MLlib models for imputing missing bronze values and clustering polymers.

Features are aggregated in Spark and materialized once. Each method is a class label and each monomer is a dimension
of a sparse vector. Only the labels, vocabulary and fitted parameters are collected to the driver.
"""

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifhouse.analytics.molecules import get_entry_methods
from cifhouse.analytics.polymers import POLYMER, count_monomers
from cifhouse.functions.values import is_finite
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join
from cifhouse.runtime.concurrency import run_concurrently
from cifhouse.runtime.scratch import Scratch, materialize

SEED = 7
TREE_DEPTHS = (4, 8, 16)
SUBCLUSTERS_PER_CLUSTER = 8
# k-means converges once no centroid moves further than this, measured in monomer fractions.
CENTROID_TOLERANCE = 0.002
# MLlib requires iteration and vocabulary limits. With this value, only the tolerance stops training.
_UNBOUNDED = 2**31 - 1


def predict_methods(entity: DataFrame, exptl: DataFrame) -> DataFrame:
    """Predict each entry's experimental method from its molecules using a decision tree.

    Entries with exactly one method are labelled. A hash of the id assigns 3/16 of them to the `test` split.
    """
    polymer_weight = (
        f"if(type = 'polymer' AND {is_finite('formula_weight')}, formula_weight, 0)"
    )
    molecule_stats = aggregate(
        entity,
        ["experiment_id"],
        f"""array(count_if(type = 'polymer'), count_if(type = 'non-polymer'), count_if(type = 'water'),
                  count(pdbx_ec), max({polymer_weight})) AS counts""",
    )
    methods = aggregate(
        get_entry_methods(exptl),
        ["experiment_id"],
        "CASE WHEN count(*) = 1 THEN min(method) END AS known_method",
    )
    split_expr = _data_split_expr(
        "known_method", is_held_out="left(md5(experiment_id), 1) IN ('0', '1', '2')"
    )
    entries = materialize(
        molecule_stats.join(methods, "experiment_id", "left").selectExpr(
            "*", split_expr
        ),
        "methods",
    )
    output_cols = ["experiment_id", "known_method", "data_split"]

    if entries.filter("data_split = 'train'").isEmpty():
        return entries.selectExpr(*output_cols, "string(NULL) AS predicted_method")
    entries = entries.withColumn("features", array_to_vector(F.col("counts")))
    train = entries.filter("data_split = 'train'")
    indexer = StringIndexer(inputCol="known_method", outputCol="label").fit(train)
    train = indexer.transform(train)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_method", labels=indexer.labels
    )
    return decoder.transform(
        _build_decision_tree(_select_best_depth(train)).fit(train).transform(entries)
    ).select(*output_cols, "predicted_method")


def _build_decision_tree(depth: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        maxDepth=depth, minInstancesPerNode=3, impurity="entropy", seed=SEED
    )


def _select_best_depth(train: DataFrame) -> int:
    """Return the most accurate tree depth on a 25% validation split, preferring the smallest on ties."""
    is_validation = F.expr("pmod(hash(experiment_id), 4) = 0")
    if train.filter(~is_validation).isEmpty():
        return TREE_DEPTHS[0]

    def count_correct(depth: int) -> int:
        model = _build_decision_tree(depth).fit(train.filter(~is_validation))
        return (
            model.transform(train.filter(is_validation))
            .filter("prediction = label")
            .count()
        )

    scores = run_concurrently(
        train.sparkSession, *(partial(count_correct, depth) for depth in TREE_DEPTHS)
    )
    return TREE_DEPTHS[scores.index(max(scores))]


def impute_weights(poly_seq: DataFrame, entity: DataFrame) -> DataFrame:
    """Predict molecular weight from monomer composition for every molecule with a sequence.

    Regresses log mean residue weight on monomer fractions, using Huber loss for robustness to incorrectly
    reported weights. Every fifth `seq_id` is held out as `test`.
    """
    stated_weights = entity.selectExpr(
        "seq_id",
        "experiment_id",
        "id AS entity_id",
        f"if({is_finite('formula_weight')} AND formula_weight > 0, formula_weight, NULL) AS stated_weight",
    )
    split_expr = _data_split_expr("stated_weight", is_held_out="seq_id % 5 = 0")
    molecules, metrics = Scratch(entity.sparkSession, "weights").store_measured(
        skew_join(
            stated_weights, compute_compositions(poly_seq), POLYMER, "inner"
        ).selectExpr("*", split_expr),
        "approx_percentile(if(data_split = 'train', stated_weight / sequence_length, NULL), 0.5) AS weight",
    )
    output_cols = ["seq_id", "experiment_id", "stated_weight", "data_split"]
    if metrics["weight"] is None:
        return molecules.selectExpr(*output_cols, "double(NULL) AS predicted_weight")

    median_residue_weight = f"{metrics['weight']!r}D"
    molecules = _with_composition_features(
        molecules, molecules.filter("data_split = 'train'")
    )
    train = molecules.filter("data_split = 'train'").selectExpr(
        "features",
        f"ln(stated_weight) - ln(sequence_length) - ln({median_residue_weight}) AS label",
    )
    model = LinearRegression(loss="huber", fitIntercept=False, maxIter=_UNBOUNDED).fit(
        train
    )
    prediction_expr = f"exp(prediction) * {median_residue_weight} * sequence_length AS predicted_weight"
    return model.transform(molecules).selectExpr(*output_cols, prediction_expr)


def cluster_compositions(poly_seq: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster polymers by monomer composition and compute each one's squared distance to its centroid.

    k-means with a small k is sensitive to initialization, so this fits many small subclusters
    and then merges them.
    """
    scratch = Scratch(poly_seq.sparkSession, "clusters")
    polymers, metrics = scratch.store_measured(
        compute_compositions(poly_seq), "count(*) AS polymers"
    )
    if metrics["polymers"]:
        features = _with_composition_features(polymers, polymers)
        # The block solver fails when there are fewer distinct points than centroids.
        num_subclusters = num_clusters * SUBCLUSTERS_PER_CLUSTER
        model = KMeans(
            k=num_subclusters,
            tol=CENTROID_TOLERANCE,
            maxIter=_UNBOUNDED,
            solver="row",
            seed=SEED,
        ).fit(features)
        cluster_ids = _merge_subclusters(
            model.clusterCenters(), model.summary.clusterSizes, num_clusters
        )
        assignments = model.transform(features).selectExpr(
            *polymers.columns,
            f"array({', '.join(map(str, cluster_ids))})[prediction] AS cluster_id",
        )
        polymers = _fill_empty_clusters(
            scratch.store(assignments), range(max(cluster_ids) + 1, num_clusters)
        )
    else:
        polymers = polymers.selectExpr("*", "0 AS cluster_id")

    fractions = polymers.selectExpr(
        *POLYMER, "sequence_length", "cluster_id", "inline(shares)"
    )
    cluster_sizes = aggregate(polymers, ["cluster_id"], "count(*) AS size")
    centroids = (
        aggregate(fractions, ["cluster_id", "mon_id"], "sum(share) AS total")
        .join(cluster_sizes, "cluster_id")
        .selectExpr("cluster_id", "mon_id", "total / size AS mean")
        .selectExpr(
            "*", "sum(mean * mean) OVER (PARTITION BY cluster_id) AS squared_norm"
        )
    )
    return aggregate(
        skew_join(fractions, centroids, ["cluster_id", "mon_id"]),
        [*POLYMER, "sequence_length", "cluster_id"],
        "greatest(sum(share * (share - 2 * mean)) + max(squared_norm), 0) AS squared_distance",
    )


def compute_compositions(poly_seq: DataFrame) -> DataFrame:
    """Compute each polymer's `sequence_length` and `shares`, with one (`mon_id`, `share`) per distinct monomer."""
    monomer_counts = aggregate(
        count_monomers(poly_seq),
        POLYMER,
        "int(sum(residues)) AS sequence_length",
        "sort_array(collect_list(struct(mon_id, residues))) AS counts",
    )
    share = "struct(found.mon_id AS mon_id, found.residues / sequence_length AS share)"
    return monomer_counts.selectExpr(
        *POLYMER, "sequence_length", f"transform(counts, found -> {share}) AS shares"
    )


def _with_composition_features(polymers: DataFrame, train: DataFrame) -> DataFrame:
    """Add `features`, a sparse vector of monomer fractions over the vocabulary fitted on `train`."""
    monomers = F.expr(
        "flatten(transform(shares, s -> array_repeat(s.mon_id, int(round(s.share * sequence_length)))))"
    )
    vectorizer = CountVectorizer(
        inputCol="monomers", outputCol="counts", vocabSize=_UNBOUNDED
    )
    model = vectorizer.fit(train.select(F.col("shares.mon_id").alias("monomers")))
    vectorized = model.transform(polymers.withColumn("monomers", monomers))
    return (
        Normalizer(p=1, inputCol="counts", outputCol="features")
        .transform(vectorized)
        .drop("monomers", "counts")
    )


def _merge_subclusters(
    centroids: list[np.ndarray], sizes: list[int], num_clusters: int
) -> list[int]:
    """Merge subclusters by minimum-variance linkage (Ward, 1963) and return each one's cluster id."""
    groups = {
        (index,): (centroid, sizes[index])
        for index, centroid in enumerate(centroids)
        if sizes[index]
    }

    def compute_merge_cost(pair: tuple) -> float:
        (a, size_a), (b, size_b) = map(groups.get, pair)
        return size_a * size_b / (size_a + size_b) * (a - b) @ (a - b)

    while len(groups) > num_clusters:
        first, second = min(combinations(groups, 2), key=compute_merge_cost)
        (a, size_a), (b, size_b) = groups.pop(first), groups.pop(second)
        groups[first + second] = (a * size_a + b * size_b) / (
            size_a + size_b
        ), size_a + size_b
    cluster_ids = {
        index: cluster_id
        for cluster_id, subclusters in enumerate(groups)
        for index in subclusters
    }
    return [cluster_ids.get(index, 0) for index in range(len(centroids))]


def _fill_empty_clusters(polymers: DataFrame, empty_cluster_ids: range) -> DataFrame:
    """Fill each cluster left empty by too few subclusters with a composition from a cluster that has several."""
    for cluster_id in empty_cluster_ids:
        candidates = aggregate(
            polymers, ["cluster_id"], "nullif(max(shares), min(shares)) AS spare"
        )
        composition_hash = candidates.selectExpr(
            "sha2(to_json(max(spare)), 256)"
        ).first()[0]
        if composition_hash is None:
            break
        cluster_id_expr = f"if(sha2(to_json(shares), 256) = '{composition_hash}', {cluster_id}, cluster_id)"
        polymers = polymers.withColumn("cluster_id", F.expr(cluster_id_expr))
    return polymers


def _data_split_expr(label: str, is_held_out: str) -> str:
    return f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN {is_held_out} THEN 'test' ELSE 'train' END AS data_split"
