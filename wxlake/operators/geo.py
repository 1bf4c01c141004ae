"""City geography: shared coordinates, duplicate names, nearest neighbours and 2 km clusters.

Cities at exactly the same coordinates are first collapsed into one *site* (a coordinate may
hold many cities), so no step pairs the members of a site with each other.  Spatial search
uses a lat/lon grid: a site meets the sites of neighbouring cells through an equi-join on the
cell, never a cross join.

Nearest neighbours are exact: the search ring around a site grows until its k-th candidate is
no farther than a proven lower bound on the distance to anything outside the searched block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from wxlake.operators.analytics import top_k_with_ties


#: Cubes are not made smaller than this: coordinates have no more digits.
SMALLEST_CUBE_KM = 1e-5


def shared_coordinate_cities(cities: DataFrame) -> DataFrame:
    """Coordinate pairs held by two or more cities, ids ascending and names in the same order."""
    groups = cities.groupBy("latitude", "longitude").agg(
        F.array_sort(F.collect_list(F.struct("city_id", "name"))).alias("members"))
    return groups.filter(F.size("members") >= 2).select(
        "latitude", "longitude",
        F.transform("members", lambda m: m["city_id"]).alias("city_ids"),
        F.transform("members", lambda m: m["name"]).alias("names"))


def _nfc(names):
    import unicodedata
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


nfc_normalize = F.pandas_udf(_nfc, T.StringType())


def name_key(col: str = "name") -> Column:
    """Unicode NFC form, surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(nfc_normalize(F.col(col)), r"^\s+|\s+$", ""))


def duplicate_city_names(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Name keys held by two or more ids, with the distinct stored spellings and the facts
    carried by those ids (facts are counted per id first, so a hot id is one row)."""
    per_id = facts.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    keyed = cities.select("city_id", "name", name_key().alias("name_key")).join(per_id, "city_id", "left")
    out = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("city_id")).alias("city_ids"),
        F.count_distinct("name").cast("int").alias("raw_names"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"))
    return out.filter(F.size("city_ids") >= 2)


def sites(cities: DataFrame, keep_ids: int) -> DataFrame:
    """One row per distinct coordinate: ``site_lat, site_lon, n`` and ``ids``, its ``keep_ids``
    smallest city ids ascending (found per partition first, so no task holds a whole site)."""
    smallest = top_k_with_ties(cities.select("city_id", "latitude", "longitude",
                                             (-F.col("city_id")).alias("_neg"),
                                             F.concat_ws(",", F.col("latitude").cast("string"),
                                                         F.col("longitude").cast("string")).alias("_site")),
                               "_site", "_neg", keep_ids)
    kept = smallest.groupBy("latitude", "longitude").agg(
        F.slice(F.array_sort(F.collect_list("city_id")), 1, keep_ids).alias("ids"))
    counts = cities.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(kept, ["latitude", "longitude"]).select(
        F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"), "n", "ids")


def _place(lat: Column | str, lon: Column | str) -> list[Column]:
    """A point of the globe in space (km).  Straight distances there are at most those over the
    ground, and neither the poles nor longitude 180 are special."""
    la, lo = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return [r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)]


def cube_of(lat: Column | str, lon: Column | str, size: float) -> Column:
    """The cube of ``size`` km that a point lies in."""
    return F.struct(*(F.floor(x / F.lit(size)).cast("long").alias(n) for x, n in zip(_place(lat, lon), "xyz")))


def cubes_around(cube: str) -> Column:
    """The cube and the 26 that touch it."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.array(*(F.struct(*((F.col(f"{cube}.{n}") + d).alias(n) for n, d in zip("xyz", step))) for step in steps))


def grid_size(site_df: DataFrame, per_cell: float = 8.0, most: int = 64) -> float:
    """Cube size (km) at which a search should begin: about ``per_cell`` sites per occupied cube over the
    bounding box, and never more than ``most`` in one cube.

    Searches double the cubes for sites that found too little.  Few such sites lie near each other, so
    a dense town costs as little as open country, as long as the first cubes are small enough for it.
    """
    s = site_df.agg(F.count(F.lit(1)).alias("n"), F.min("site_lat").alias("a"), F.max("site_lat").alias("b"),
                    F.min("site_lon").alias("c"), F.max("site_lon").alias("d")).first()
    if not s or not s["n"]:
        return 100.0
    area = max((s["b"] - s["a"]) * (s["d"] - s["c"]), 1e-9)
    size = 111.0 * math.sqrt(area * per_cell / s["n"])
    while size > SMALLEST_CUBE_KM:
        fullest = site_df.groupBy(cube_of("site_lat", "site_lon", size)).count().agg(F.max("count")).first()[0]
        if fullest <= most:
            break
        size /= max(2.0, math.sqrt(fullest / most))
    return size


def outside_bound_km(lat: Column, lon: Column, size: float) -> Column:
    """Lower bound on the distance from a point to any point outside the cubes around its own."""
    if size > EARTH_RADIUS_KM:
        return F.lit(float("inf"))
    inside = [x - F.floor(x / F.lit(size)) * F.lit(size) for x in _place(lat, lon)]
    return F.lit(size) + F.least(*inside, *(F.lit(size) - x for x in inside))


def nearest_cities(cities: DataFrame, k: int = 3) -> DataFrame:
    """For every city, its ``k`` nearest other cities by haversine distance (ties by smaller
    id): ``(city_id, rank, neighbour_id, distance_km)``.

    Each search round probes the 27 grid cubes around every unresolved site; a
    site is resolved when the sites within the distance of its k-th candidate city are all
    inside the block (that distance is at most the block's lower bound).  Unresolved sites
    retry with cubes twice as large, so the search ends at the latest when they hold the whole
    globe.  Each site only needs ``k`` more cities than its own members provide.
    """
    spark = cities.sparkSession
    st = sites(cities, k + 1).checkpoint()
    size = grid_size(st)
    st = st.withColumn("need", F.greatest(F.lit(0), F.lit(k) - (F.col("n") - 1)))
    pending = st.filter(F.col("need") > 0).select("site_lat", "site_lon", "need")
    found = []
    while not pending.isEmpty():
        targets = st.select(cube_of("site_lat", "site_lon", size).alias("cube"),
                            F.col("site_lat").alias("t_lat"), F.col("site_lon").alias("t_lon"),
                            F.col("n").alias("t_n"), F.col("ids").alias("t_ids"))
        probes = (pending.withColumn("own", cube_of("site_lat", "site_lon", size))
                  .withColumn("cube", F.explode(cubes_around("own"))).drop("own"))
        cand = (probes.join(targets, "cube")
                .filter((F.col("t_lat") != F.col("site_lat")) | (F.col("t_lon") != F.col("site_lon")))
                .withColumn("d", haversine_km(F.col("site_lat"), F.col("site_lon"), F.col("t_lat"), F.col("t_lon"))))
        w = Window.partitionBy("site_lat", "site_lon").orderBy("d").rangeBetween(Window.unboundedPreceding, 0)
        cand = cand.withColumn("cum", F.sum(F.least(F.col("t_n"), F.lit(k))).over(w))
        per_site = cand.groupBy("site_lat", "site_lon").agg(
            F.min(F.when(F.col("cum") >= F.col("need"), F.col("d"))).alias("dmax"))
        status = (pending.join(per_site, ["site_lat", "site_lon"], "left")
                  .withColumn("bound", outside_bound_km(F.col("site_lat"), F.col("site_lon"), size)))
        status = status.withColumn(
            "ok", (F.col("bound") == F.lit(float("inf"))) | (F.col("dmax").isNotNull() & (F.col("dmax") <= F.col("bound")))).checkpoint()
        done = status.filter("ok").select("site_lat", "site_lon", "dmax")
        found.append(cand.join(done, ["site_lat", "site_lon"])
                     .filter(F.col("dmax").isNull() | (F.col("d") <= F.col("dmax")))
                     .select("site_lat", "site_lon", "d", "t_ids").checkpoint())
        pending = status.filter("NOT ok").select("site_lat", "site_lon", "need")
        size *= 2
    other_ids = spark.createDataFrame([], "site_lat double, site_lon double, neighbour_id bigint, distance_km double")
    for part in found:
        other_ids = other_ids.unionByName(part.select("site_lat", "site_lon", F.explode("t_ids").alias("neighbour_id"),
                                                      F.col("d").alias("distance_km")))
    own = st.select("site_lat", "site_lon", F.explode("ids").alias("neighbour_id"), F.lit(0.0).alias("distance_km"))
    per_site = own.unionByName(other_ids).groupBy("site_lat", "site_lon").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "neighbour_id"))).alias("cands"))
    members = cities.select("city_id", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"))
    picked = members.join(per_site, ["site_lat", "site_lon"]).select(
        "city_id", F.slice(F.filter("cands", lambda c: c["neighbour_id"] != F.col("city_id")), 1, k).alias("top"))
    return picked.select("city_id", F.posexplode("top").alias("pos", "c")).select(
        "city_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("c.neighbour_id").alias("neighbour_id"),
        F.col("c.distance_km").alias("distance_km"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(a, b)`` with ``a < b``."""
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id of that node's neighbourhood."""
    nb = _both_ways(edges)
    low = nb.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _ordered(nb.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).filter(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    return _ordered(down.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                    .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components as ``(node, label)``, the label being the component's smallest id.

    Alternating large-star and small-star contractions (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) until the edge set stops changing; each step is a
    min-aggregation and a join on node ids, never a neighbour list, and never has more edges
    than the input.  The rounds grow with the logarithm of the component size, not its
    diameter.  The edge set is checkpointed each round.  ``edges`` holds ``(a, b)`` in any
    direction; ``nodes`` holds ``node``, including nodes without edges.
    """
    current = _ordered(edges).checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        same = (nxt.subtract(current).limit(1).count() == 0
                and current.subtract(nxt).limit(1).count() == 0)
        current = nxt
        if same:
            break
    star = current.groupBy("b").agg(F.min("a").alias("label"))
    return (nodes.join(star.withColumnRenamed("b", "node"), "node", "left")
            .select("node", F.coalesce(F.col("label"), F.col("node")).alias("label")))


def _boxes(cells: DataFrame) -> DataFrame:
    """Per cube, the bounds of its members in space."""
    return cells.groupBy("cube").agg(F.min("node").alias("cell"), *(
        f(f"p.{n}").alias(f"{side}_{n}") for n in "xyz" for f, side in ((F.min, "low"), (F.max, "high"))))


def _apart(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """The smallest squared distance between points of two boxes, given how their bounds' names begin."""
    gaps = [F.greatest(F.lit(0.0), F.col(f"{low_a}{n}") - F.col(f"{high_b}{n}"), F.col(f"{low_b}{n}") - F.col(f"{high_a}{n}")) for n in "xyz"]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def proximity_links(points: DataFrame, link_km: float) -> DataFrame:
    """Links ``(a, b)`` that connect the ``points`` (``node, latitude, longitude``) as all pairs at most ``link_km``
    apart would (up to 300 km, where the ground's curve begins to matter).

    Members of a cube whose diagonal is shorter than ``link_km`` are connected by definition, so each cube is one
    node.  Neighbouring cubes are first compared by one member each.  Only cubes still in different
    components then compare the members that lie near the other cube.
    """
    size = link_km / math.sqrt(3) * 0.9999
    lat, lon = F.col("latitude"), F.col("longitude")
    cells = points.select("node", "latitude", "longitude", cube_of(lat, lon, size).alias("cube"),
                          F.struct(*(x.alias(n) for x, n in zip(_place(lat, lon), "xyz"))).alias("p")).checkpoint()
    boxes = _boxes(cells)
    first = cells.select(F.col("node").alias("cell"), "latitude", "longitude")
    boxes = boxes.join(first, "cell").checkpoint()
    within = cells.join(boxes.select("cube", "cell"), "cube").select("node", "cell", "latitude", "longitude", "p").checkpoint()

    ahead = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    steps = F.array(*(F.struct(*((F.col("cube")[n] + d).alias(n) for n, d in zip("xyz", step))) for step in ahead))
    others = boxes.select("cube", *(F.col(c).alias(f"o_{c}") for c in boxes.columns if c != "cube"))
    reach = (link_km * 1.0001) ** 2
    near = (boxes.withColumn("cube", F.explode(steps)).join(others, "cube")
            .filter(_apart("low_", "high_", "o_low_", "o_high_") <= reach)
            .withColumn("linked", haversine_km(lat, lon, F.col("o_latitude"), F.col("o_longitude")) <= link_km).checkpoint())
    between = near.filter("linked").select(F.col("cell").alias("a"), F.col("o_cell").alias("b"))
    links = between.unionByName(within.select(F.col("cell").alias("a"), F.col("node").alias("b")))
    undecided = near.filter("NOT linked")
    if undecided.isEmpty():
        return links

    labels = min_label_components(boxes.select(F.col("cell").alias("node")), between).checkpoint()
    open_pairs = (undecided.join(labels.toDF("cell", "label"), "cell").join(labels.toDF("o_cell", "o_label"), "o_cell")
                  .filter(F.col("label") != F.col("o_label")))

    def facing(own: str, other: str, names: list[str]) -> DataFrame:
        """Members of one cube of each open pair that are within reach of the other cube's box."""
        bounds = open_pairs.select("cell", "o_cell", F.col(own).alias("side"), *(F.col(f"{other}{b}_{n}") for b in ("low", "high") for n in "xyz"))
        members = within.select(F.col("cell").alias("side"), *(F.col(c).alias(n) for c, n in zip(("node", "latitude", "longitude"), names)),
                                *(F.col(f"p.{n}").alias(f"at_{n}") for n in "xyz"))
        return (bounds.join(members, "side").filter(_apart("at_", "at_", f"{other}low_", f"{other}high_") <= reach)
                .select("cell", "o_cell", *names))

    pairs = facing("cell", "o_", ["a", "a_lat", "a_lon"]).join(facing("o_cell", "", ["b", "b_lat", "b_lon"]), ["cell", "o_cell"])
    close = pairs.filter(haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= link_km)
    return links.unionByName(close.select(F.col("cell").alias("a"), F.col("o_cell").alias("b")).distinct())


def proximity_components(cities: DataFrame, link_km: float = 2.0) -> DataFrame:
    """Clusters of cities linked by great-circle distances of at most ``link_km``, transitively:
    ``(city_id, component_id, component_size)`` with the smallest member id as component id.

    Cities at one coordinate are one node of :func:`proximity_links`; components come from
    :func:`min_label_components`.
    """
    st = cities.groupBy("latitude", "longitude").agg(F.min("city_id").alias("node"), F.count(F.lit(1)).alias("n")).checkpoint()
    labels = min_label_components(st.select("node"), proximity_links(st.select("node", "latitude", "longitude"), link_km))
    sized = st.join(labels, "node").select("latitude", "longitude", "label", "n")
    comp = sized.groupBy("label").agg(F.sum("n").cast("long").alias("component_size"))
    per_site = sized.join(comp, "label").select("latitude", "longitude", F.col("label").alias("component_id"), "component_size")
    return cities.select("city_id", "latitude", "longitude").join(per_site, ["latitude", "longitude"]).select(
        "city_id", F.col("component_id").cast("long").alias("component_id"), "component_size")
