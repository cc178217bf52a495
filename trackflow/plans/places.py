"""Where fleets stand and operate: stop-place regions and position clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.components import connected_cells
from trackflow.plans.devices import grid_cells, with_fix
from trackflow.plans.readings import load_readings, readings_cte
from trackflow.session import reliable_checkpoint

# Busy zero-speed cells and the smallest cell of their 8-connected region (DuckDB SQL).
STOP_PLACE_REGIONS_SQL = readings_cte(
    """, busy AS (
  SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
         count(*) AS readings
  FROM readings WHERE speed = 0 AND NOT (lat = 0 AND lon = 0)
  GROUP BY ALL HAVING count(*) >= 5
), edges AS (
  SELECT a.cell_lat AS la, a.cell_lon AS lo, b.cell_lat AS lb, b.cell_lon AS lob
  FROM busy a JOIN busy b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reach AS (
  WITH RECURSIVE r(la, lo, lb, lob) AS (
    SELECT la, lo, lb, lob FROM edges
    UNION
    SELECT r.la, r.lo, e.lb, e.lob FROM r JOIN edges e ON e.la = r.lb AND e.lo = r.lob
  )
  SELECT la, lo, min((lb, lob)) AS region FROM r GROUP BY la, lo
)
SELECT b.cell_lat, b.cell_lon, b.readings, reach.region[1] AS region_lat, reach.region[2] AS region_lon
FROM busy b JOIN reach ON reach.la = b.cell_lat AND reach.lo = b.cell_lon"""
)


def stop_place_regions(spark: SparkSession, data_dir: str, min_readings: int = 5) -> DataFrame:
    """Busy grid cells of standing devices, grouped into connected regions.

    A cell (0.01 degree, coordinates as reported) is busy with at least
    ``min_readings`` zero-speed readings with a fix. Busy cells touching by edge
    or corner form a region, named by its smallest (cell_lat, cell_lon).
    """
    standing = grid_cells(with_fix(load_readings(spark, data_dir).filter(F.col("speed") == 0)))
    busy = reliable_checkpoint(
        standing.groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("readings"))
        .filter(F.col("readings") >= min_readings)
    )
    regions = connected_cells(busy.select("cell_lat", "cell_lon"))
    return busy.join(regions, ["cell_lat", "cell_lon"]).select(
        "cell_lat", "cell_lon", "readings", "region_lat", "region_lon"
    )


def position_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster reported positions (with a fix) into ``k`` centres with Spark ML k-means.

    Coordinates are used as reported, so swapped trackers form clusters of
    their own. Returns one row per centre: cluster, center_lat, center_lon,
    readings and devices assigned to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = with_fix(load_readings(spark, data_dir)).select("id", "lat", "lon")
    vectors = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(vectors)
    assigned = model.transform(vectors)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double",
    )
    sizes = (
        assigned.groupBy("cluster", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cluster")
        .agg(F.sum("n").cast("long").alias("readings"), F.count(F.lit(1)).alias("devices"))
    )
    return centres.join(sizes, "cluster", "left").select(
        "cluster", "center_lat", "center_lon",
        F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("devices", F.lit(0)).alias("devices"),
    )
