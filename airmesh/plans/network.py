"""Jobs over the valid route graph: complete airports one per id, and route edges with stops
whose two ends are such airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmesh.operators import aggregates as agg
from airmesh.operators import clean
from airmesh.operators import graph as gr
from airmesh.operators import reach
from airmesh.operators.connections import most_wanted_links
from airmesh.plans import params
from airmesh.sources import tables

MISSING_AIRPORT = "Missing airport"


def load_graph(spark: SparkSession, folder: str, edge_extra: tuple[str, ...] = ()) -> gr.Graph:
    """The valid route graph of the stored airports and routes."""
    return gr.valid_graph(tables.airports(spark, folder), tables.routes(spark, folder), edge_extra=edge_extra)


def load_triplet_graph(spark: SparkSession, folder: str, edge_extra: tuple[str, ...] = ()) -> gr.Graph:
    """Valid airports and the route edges with stops, not yet restricted to valid ends: the
    triplet joins with the airports keep exactly the valid edges, so no membership test runs."""
    return gr.Graph(gr.valid_airports(tables.airports(spark, folder)),
                    gr.route_edges(tables.routes(spark, folder), extra=edge_extra))


def route_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid edge with the names and countries of both its airports."""
    return gr.triplets(load_triplet_graph(spark, folder))


def valid_route_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the valid route graph; loops on valid airports stay."""
    return load_graph(spark, folder).edges.select("src", "dst", "stops")


def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree plus out-degree of every airport with a valid edge."""
    return agg.degrees(load_graph(spark, folder).edges)


def airports_with_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Valid airports with their degree attached; null for airports without a valid edge."""
    g = load_graph(spark, folder)
    out = gr.join_vertices(g, agg.degrees(g.edges))
    return out.vertices.select("id", "name", "country", "degree")


def busiest_and_quietest_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airports of highest and of lowest non-zero degree, ties to the lowest id."""
    g = load_graph(spark, folder)
    ext = agg.extremes(agg.degrees(g.edges), "id", "degree")
    names = g.vertices.select("id", "name", "country")
    return F.broadcast(ext).join(names, "id").select("kind", "id", "name", "country", "degree")


def busiest_airport_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country of a valid airport: its number of airports and the one of highest degree."""
    g = load_graph(spark, folder)
    with_degree = g.vertices.join(agg.degrees(g.edges), "id", "left")
    best = F.max(F.when(F.col("degree").isNotNull(),
                        F.struct(F.col("degree"), (-F.col("id")).alias("neg_id"), F.col("id"), F.col("name"))))
    per_country = with_degree.groupBy("country").agg(F.count(F.lit(1)).alias("n_airports"), best.alias("b"))
    return per_country.select("country", "n_airports", F.col("b.id").alias("id"), F.col("b.name").alias("name"),
                              F.col("b.degree").alias("degree"))


def edges_between_airports(spark: SparkSession, folder: str, src_name: str = params.SOURCE_AIRPORT,
                           dst_name: str = params.TARGET_AIRPORT) -> DataFrame:
    """Every valid edge from one airport to another, each resolved by exact name, lowest id."""
    g = load_graph(spark, folder)
    src = gr.vertex_by_name(g.vertices, src_name).select(F.col("id").alias("src"))
    dst = gr.vertex_by_name(g.vertices, dst_name).select(F.col("id").alias("dst"))
    return (g.edges.join(F.broadcast(src), "src", "left_semi").join(F.broadcast(dst), "dst", "left_semi")
            .select("src", "dst", "stops"))


def edges_to_country(spark: SparkSession, folder: str, src: int = params.EDGE_SOURCE_ID,
                     country: str = params.DEST_COUNTRY) -> DataFrame:
    """Valid edges from one airport into the valid airports of a country."""
    return gr.edges_to_country(load_graph(spark, folder), src, country).select("src", "dst", "stops")


def triplets_from_country(spark: SparkSession, folder: str, country: str = params.SENTENCE_COUNTRY) -> DataFrame:
    """Valid edges leaving a country, with both endpoints' names and countries."""
    return gr.triplets_from_country(load_triplet_graph(spark, folder), country)


def outgoing_edge_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport's outgoing valid edges as one list sorted by destination, then stops."""
    return agg.collect_edges(load_graph(spark, folder))


def incoming_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid airport's incoming neighbours, one entry per incoming edge, sorted by id."""
    return agg.collect_neighbors(load_graph(spark, folder))


def country_pair_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Routes, distinct airport pairs and distinct airlines per ordered pair of countries."""
    g = load_triplet_graph(spark, folder, edge_extra=("airline_id",))
    countries = ["src_country", "dst_country"]
    pairs = gr.triplets(gr.Graph(g.vertices, agg.group_edges(g.edges)), attrs=["country"])
    flown = gr.triplets(g, attrs=["country"]).groupBy(*countries, "airline_id").agg(F.count(F.lit(1)).alias("n"))
    per_pair = pairs.groupBy(*countries).agg(F.sum("trips").alias("n_routes"), F.count(F.lit(1)).alias("n_airport_pairs"))
    return per_pair.join(flown.groupBy(*countries).agg(F.count("airline_id").alias("n_airlines")), countries)


def two_leg_reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every valid airport, how many others it reaches directly and within one stop."""
    return reach.two_leg_reach_counts(load_graph(spark, folder))


def reachable_within_legs(spark: SparkSession, folder: str, name: str = params.SOURCE_AIRPORT,
                          max_legs: int = params.REACH_MAX_LEGS) -> DataFrame:
    """Airports reachable from a named airport in at most ``max_legs`` directed legs."""
    g = load_graph(spark, folder)
    source = gr.vertex_by_name(g.vertices, name).select("id")
    return reach.reachable_within(g.edges, source, max_legs)


def country_pair_fewest_legs(spark: SparkSession, folder: str) -> DataFrame:
    """For every two countries, how few legs it takes to travel from one to the other."""
    g = load_graph(spark, folder)
    legs = reach.fewest_legs_between_groups(g.vertices, g.edges, "country")
    return legs.withColumnsRenamed({"src_group": "src_country", "dst_group": "dst_country"})


def load_whole_network(spark: SparkSession, folder: str) -> gr.Graph:
    """Complete airports of the main and the feeder tables as ``id``, and all route edges of both
    with their carrier's code whose ends are among them."""
    airports, feeders = tables.airports(spark, folder), tables.feeder_airports(spark, folder)
    complete = gr.airport_vertices(airports).select("id").unionByName(gr.airport_vertices(feeders).select("id")).distinct()
    edges = (gr.route_edges(tables.routes(spark, folder), extra=("airline",))
             .unionByName(gr.route_edges(tables.feeder_routes(spark, folder), extra=("airline",))))
    return gr.Graph(complete, gr.edges_within(edges, complete))


def _graph_labelled_by_country(spark: SparkSession, folder: str) -> gr.Graph:
    """Route ends that are ids of airport rows with a country, labelled with the smallest
    country, and every route with both ends among them."""
    routes = tables.routes(spark, folder)
    endpoints = clean.route_endpoints(routes)
    rows = tables.airports(spark, folder).select("id", "country").filter(F.col("country").isNotNull())
    vertices = gr.one_per_id(rows.join(endpoints, "id", "left_semi"), ["country"])
    return gr.Graph(vertices, gr.edges_within(gr.unit_edges(routes), vertices))


def vertices_by_id_or_country(spark: SparkSession, folder: str, vertex_id: int = params.EDGE_SOURCE_ID,
                              country: str = params.LOOKUP_COUNTRY) -> DataFrame:
    """Served airports with this id or in this country, the country compared ignoring case."""
    g = _graph_labelled_by_country(spark, folder)
    return gr.vertices_by_id_or_country(g.vertices, vertex_id, country).select("id", "country")


def canada_route_sentences(spark: SparkSession, folder: str, country: str = params.SENTENCE_COUNTRY) -> DataFrame:
    """One sentence per airport pair leaving a country: how many routes, and into which country."""
    g = _graph_labelled_by_country(spark, folder)
    src_ids = g.vertices.filter(F.col("country") == F.lit(country)).select(F.col("id").alias("src"))
    pairs = agg.group_edges(g.edges.join(src_ids, "src", "left_semi"))
    dst = g.vertices.select(F.col("id").alias("dst"), F.col("country").alias("dst_country"))
    out = pairs.join(dst, "dst")
    sentence = F.format_string("There were %d trips from %s to %s.", F.col("trips"), F.lit(country), F.col("dst_country"))
    return out.select("src", "dst", "dst_country", "trips", sentence.alias("sentence"))


def _airport_names(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest non-null name of every airport id."""
    rows = tables.airports(spark, folder).select("id", "name").filter(F.col("name").isNotNull())
    return rows.groupBy("id").agg(F.min("name").alias("name"))


def _named_pairs(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    names = _airport_names(spark, folder)
    src = names.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    dst = names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    out = pairs.join(src, "src", "left").join(dst, "dst", "left")
    return (out.withColumn("src_name", F.coalesce("src_name", F.lit(MISSING_AIRPORT)))
            .withColumn("dst_name", F.coalesce("dst_name", F.lit(MISSING_AIRPORT))))


def route_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """One sentence per directed airport pair: how many route records join them, by name."""
    pairs = agg.group_edges(gr.unit_edges(tables.routes(spark, folder)))
    out = _named_pairs(spark, folder, pairs)
    sentence = F.format_string("There were %d trips from %s to %s.", F.col("trips"), F.col("src_name"), F.col("dst_name"))
    return out.select("src", "dst", "trips", sentence.alias("sentence"))


def top_routes(spark: SparkSession, folder: str, k: int = params.TOP_ROUTES) -> DataFrame:
    """The ``k`` most served directed airport pairs, with both names."""
    pairs = agg.group_edges(gr.unit_edges(tables.routes(spark, folder)))
    top = pairs.orderBy(F.col("trips").desc(), "src", "dst").limit(k)
    ranked = top.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("trips").desc(), "src", "dst")).cast("int"))
    out = _named_pairs(spark, folder, ranked)
    return out.select("position", "src", "dst", "src_name", "dst_name", "trips")


def missing_direct_routes(spark: SparkSession, folder: str, k: int = params.MISSING_ROUTES) -> DataFrame:
    """The ``k`` airport pairs without a direct route that most one-stop connections join: where a new
    route would replace most of them."""
    g = load_graph(spark, folder)
    wanted = most_wanted_links(g.edges, k)
    place = F.row_number().over(Window.orderBy(F.col("n_options").desc(), "src", "dst")).cast("int")
    return gr.triplets(gr.Graph(g.vertices, wanted.withColumn("position", place)), attrs=["name"]).select(
        "position", "src", "dst", "src_name", "dst_name", "n_vias", "n_options")
