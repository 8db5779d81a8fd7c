"""Segment US insiders by trading behaviour, using k-means on standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, exprs, literal
from lockstep.operators.frames import order_deterministically
from lockstep.sources.workspace import checkpointed

FEATURES = {
    "activity": "ln(1 + trades)",
    "buy_share": "buys / trades",
    "sell_share": "sells / trades",
    "coordinated_share": "coalesce(try_divide(passing_groups, buy_groups), 0D)",
}
_FEATURE_ARRAY = f"array({', '.join(FEATURES)})"
# Retry with a new seed if the within-cluster variance exceeds this fraction of the total.
_MAX_UNEXPLAINED_VARIANCE = 0.4
_NUM_INITIALIZATIONS = 5


def segment_parties(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Compute four features for each row of `build_party_profiles` and assign a segment from 0 to `num_segments` - 1."""
    party_features = checkpointed(
        profiles.selectExpr(
            "party", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )
    # Collapse parties with identical features into one weighted point.
    points = order_deterministically(party_features.groupBy(*FEATURES).count())
    sample_points = sorted(
        row[0] for row in points.selectExpr(_FEATURE_ARRAY).take(num_segments + 1)
    )
    if len(sample_points) <= num_segments:
        points_sql = (
            ", ".join(
                f"array({', '.join(map(literal, point))})" for point in sample_points
            )
            or _FEATURE_ARRAY
        )
        return party_features.selectExpr(
            "*",
            f"int(array_position(array({points_sql}), {_FEATURE_ARRAY})) - 1 AS segment",
        )

    stddev_exprs = (
        f"if(min({name}) < max({name}), round(stddev_pop({name}), 9), 0)"
        for name in FEATURES
    )
    num_parties, *stddevs = party_features.selectExpr("count(*)", *stddev_exprs).first()
    scaled_exprs = [
        f"{name} / {literal(stddev)}"
        for name, stddev in zip(FEATURES, stddevs)
        if stddev
    ]
    feature_vector = array_to_vector(*exprs(f"array({', '.join(scaled_exprs)})"))
    fit_results = []
    for seed in range(_NUM_INITIALIZATIONS):
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
            tol=0.005,
        )
        model = estimator.fit(points.withColumn("features", feature_vector))
        unexplained_variance = model.summary.trainingCost / (
            num_parties * len(scaled_exprs)
        )
        fit_results.append(
            (
                num_segments - len(model.clusterCenters()),
                unexplained_variance,
                seed,
                model,
            )
        )
        if fit_results[-1][:2] <= (0, _MAX_UNEXPLAINED_VARIANCE):
            break
    return (
        min(fit_results)[-1]
        .transform(party_features.withColumn("features", feature_vector))
        .drop("features")
    )


def segment_means(segmented_parties: DataFrame) -> DataFrame:
    """Return the party count and feature means for each segment."""
    mean_exprs = {name: f"avg({name})" for name in FEATURES}
    return segmented_parties.groupBy("segment").agg(
        *aliased_exprs(parties="count(*)", **mean_exprs)
    )
