"""Jobs over single tables, and the served-airport graph with its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.operators import aggregates as agg
from airmesh.operators import clean
from airmesh.operators import graph as gr
from airmesh.plans import params
from airmesh.sources import tables


def airport_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complete (id, name, country) rows; an id with two names keeps both here."""
    return gr.airport_vertices(tables.airports(spark, folder))


def airline_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complete (id, name) airline rows; the placeholder airline -1 is ordinary here."""
    return gr.airline_vertices(tables.airlines(spark, folder))


def route_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per route record with both ends and stops present; unknown ids and loops stay."""
    return gr.route_edges(tables.routes(spark, folder))


def route_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airport ids at either end of any route, unknown ids included."""
    return clean.route_endpoints(tables.routes(spark, folder))


def distinct_airport_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (id, name) pairs of the airport table; a null name is its own value."""
    pairs = clean.project_rename(tables.airports(spark, folder), {"id": "airport_id", "name": "airport_name"})
    return pairs.distinct()


def count_airlines_by_name(spark: SparkSession, folder: str, name: str = params.AIRLINE_NAME) -> DataFrame:
    """How many listed airlines bear exactly this name."""
    listed = gr.listed_airlines(tables.airlines(spark, folder))
    return agg.count_by_name(listed, name)


def first_airports(spark: SparkSession, folder: str, n: int = params.FIRST_AIRPORTS) -> DataFrame:
    """The valid airports with the lowest ids."""
    return clean.first_rows(gr.valid_airports(tables.airports(spark, folder)), n, ["id"])


def drop_incomplete_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airport rows with no null in any column and no NaN coordinate or offset."""
    return clean.drop_incomplete(tables.airports(spark, folder))


def known_endpoint_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows whose two airport ids are present."""
    return clean.known_endpoint_routes(tables.routes(spark, folder))


def abs_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport record's absolute offset from UTC."""
    return clean.abs_timezone(tables.airports(spark, folder))


def timezone_sum_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Summed absolute offsets per airport name."""
    return agg.timezone_sum_by_name(tables.airports(spark, folder))


def timezone_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Airport names ranked by summed absolute offsets, largest first."""
    return agg.timezone_ranking(tables.airports(spark, folder))


def merged_route_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Route records merged per directed airport pair, with their count as trips."""
    return agg.group_edges(gr.unit_edges(tables.routes(spark, folder)))


def airport_by_id(spark: SparkSession, folder: str, airport_id: int = params.LOOKUP_AIRPORT_ID) -> DataFrame:
    """The valid airport with this id, if any."""
    return gr.valid_airports(tables.airports(spark, folder)).filter(F.col("id") == F.lit(airport_id))


def airport_by_name(spark: SparkSession, folder: str, name: str = params.SOURCE_AIRPORT) -> DataFrame:
    """The valid airport with exactly this name and the lowest id, if any."""
    return gr.vertex_by_name(gr.valid_airports(tables.airports(spark, folder)), name)


def country_airport_ids(spark: SparkSession, folder: str, country: str = params.DEST_COUNTRY) -> DataFrame:
    """Ids of the valid airports of a country, matched exactly."""
    return gr.country_airport_ids(gr.valid_airports(tables.airports(spark, folder)), country)


def served_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (id, name) of airport rows that some route mentions and that have a name."""
    endpoints = clean.route_endpoints(tables.routes(spark, folder))
    named = tables.airports(spark, folder).select("id", "name").filter(F.col("name").isNotNull())
    return named.join(endpoints, "id", "left_semi").distinct()


def served_graph(spark: SparkSession, folder: str) -> gr.Graph:
    """The served-airport graph: served airports with names, every route
    with both ends as a unit edge, and a placeholder for each end outside the airports."""
    routes = tables.routes(spark, folder)
    endpoints = clean.route_endpoints(routes)
    named = tables.airports(spark, folder).select("id", "name").filter(F.col("name").isNotNull())
    served = gr.one_per_id(named.join(endpoints, "id", "left_semi"), ["name"])
    return gr.build_graph(served, gr.unit_edges(routes), {"name": "unknown"})


def airport_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices, edges and distinct route endpoints of the served-airport graph."""
    g = served_graph(spark, folder)
    return agg.graph_counts(g, clean.route_endpoints(tables.routes(spark, folder)))


def graph_with_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid airports plus one placeholder vertex for every route end no valid airport describes."""
    airports = tables.airports(spark, folder)
    g = gr.build_graph(gr.valid_airports(airports), gr.route_edges(tables.routes(spark, folder)),
                       {"name": "unknown", "country": "unknown"})
    return g.vertices.select("id", "name", "country", "is_placeholder")
