"""Every job of the library by name. Each takes ``(spark, folder)``, where ``folder`` holds the
stored tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from airmesh.plans import (airlines, approx, changes, connectivity, corridor, distance, feeds, network, quality, ranking,
                           routing, streams, tables)

JOBS = {
    # single tables and the served-airport graph
    "airport_vertices": tables.airport_vertices,
    "airline_vertices": tables.airline_vertices,
    "route_edges": tables.route_edges,
    "route_endpoints": tables.route_endpoints,
    "distinct_airport_names": tables.distinct_airport_names,
    "count_airlines_by_name": tables.count_airlines_by_name,
    "first_airports": tables.first_airports,
    "drop_incomplete_airports": tables.drop_incomplete_airports,
    "known_endpoint_routes": tables.known_endpoint_routes,
    "abs_timezone": tables.abs_timezone,
    "timezone_sum_by_name": tables.timezone_sum_by_name,
    "timezone_ranking": tables.timezone_ranking,
    "merged_route_pairs": tables.merged_route_pairs,
    "airport_by_id": tables.airport_by_id,
    "airport_by_name": tables.airport_by_name,
    "country_airport_ids": tables.country_airport_ids,
    "served_airports": tables.served_airports,
    "airport_graph_summary": tables.airport_graph_summary,
    "graph_with_placeholders": tables.graph_with_placeholders,
    # the valid route graph
    "route_triplets": network.route_triplets,
    "valid_route_edges": network.valid_route_edges,
    "airport_degrees": network.airport_degrees,
    "airports_with_degree": network.airports_with_degree,
    "busiest_and_quietest_airports": network.busiest_and_quietest_airports,
    "busiest_airport_per_country": network.busiest_airport_per_country,
    "edges_between_airports": network.edges_between_airports,
    "edges_to_country": network.edges_to_country,
    "triplets_from_country": network.triplets_from_country,
    "outgoing_edge_lists": network.outgoing_edge_lists,
    "incoming_neighbor_lists": network.incoming_neighbor_lists,
    "country_pair_route_counts": network.country_pair_route_counts,
    "two_leg_reach_counts": network.two_leg_reach_counts,
    "reachable_within_legs": network.reachable_within_legs,
    "country_pair_fewest_legs": network.country_pair_fewest_legs,
    "missing_direct_routes": network.missing_direct_routes,
    "vertices_by_id_or_country": network.vertices_by_id_or_country,
    "canada_route_sentences": network.canada_route_sentences,
    "route_sentences": network.route_sentences,
    "top_routes": network.top_routes,
    # distances
    "weighted_route_graph": distance.weighted_route_graph,
    "airport_distance_extremes": distance.airport_distance_extremes,
    "airline_distance_extremes": distance.airline_distance_extremes,
    "longest_direct_routes": distance.longest_direct_routes,
    # airlines
    "airline_route_extremes": airlines.airline_route_extremes,
    "airline_id_degree_extremes": airlines.airline_id_degree_extremes,
    "airline_network_profile": airlines.airline_network_profile,
    "airline_route_overlap": airlines.airline_route_overlap,
    # the two-country search
    "direct_connections": corridor.direct_connections,
    "corridor_departures": corridor.corridor_departures,
    "corridor_arrivals": corridor.corridor_arrivals,
    "country_itineraries": corridor.country_itineraries,
    "two_country_search": corridor.two_country_search,
    # connectivity
    "connected_components": connectivity.connected_components,
    "component_sizes": connectivity.component_sizes,
    "isolated_airports": connectivity.isolated_airports,
    "outside_main_network": connectivity.outside_main_network,
    "country_network_summary": connectivity.country_network_summary,
    # the network with its feeders
    "hub_dependency": connectivity.hub_dependency,
    "strongly_connected_airports": connectivity.strongly_connected_airports,
    "network_core": connectivity.network_core,
    "airport_triangles": connectivity.airport_triangles,
    # route searches
    "shortest_route": routing.shortest_route,
    "longest_route": routing.longest_route,
    "alternative_routes": routing.alternative_routes,
    "distances_from_airport": routing.distances_from_airport,
    # ranks
    "airport_pagerank": ranking.airport_pagerank,
    "approx_pagerank": ranking.approx_pagerank,
    "pagerank_top_bottom": ranking.pagerank_top_bottom,
    # delivered files
    "load_route_network": feeds.load_route_network,
    "merge_delivered_airports": feeds.merge_delivered_airports,
    "parse_airport_lines": feeds.parse_airport_lines,
    "parse_airline_lines": feeds.parse_airline_lines,
    "parse_route_lines": feeds.parse_route_lines,
    "rejected_feed_lines": feeds.rejected_feed_lines,
    "lenient_numeric_fields": feeds.lenient_numeric_fields,
    "raw_dialect_airport_lines": feeds.raw_dialect_airport_lines,
    "headerless_airport_lines": feeds.headerless_airport_lines,
    "split_trim_lines": feeds.split_trim_lines,
    # the change feed
    "apply_route_changes": changes.apply_route_changes,
    "route_state_as_of": changes.route_state_as_of,
    "route_history": changes.route_history,
    "opened_and_closed_connections": changes.opened_and_closed_connections,
    "busiest_airport_over_time": changes.busiest_airport_over_time,
    "route_change_dedup_stream": streams.route_change_dedup_stream,
    "route_change_daily_counts": streams.route_change_daily_counts,
    "airline_change_totals_stream": streams.airline_change_totals_stream,
    "hourly_change_counts_watermarked": streams.hourly_change_counts_watermarked,
    # quality
    "airport_data_quality": quality.airport_data_quality,
    "route_data_quality": quality.route_data_quality,
    "canonical_airports": quality.canonical_airports,
    "csv_network_profile": quality.csv_network_profile,
    "repair_route_airports": quality.repair_route_airports,
    "airport_country_imputation": quality.airport_country_imputation,
    # approximate summaries
    "approx_distinct_endpoints": approx.approx_distinct_endpoints,
    "approx_degree_quantiles": approx.approx_degree_quantiles,
    "approx_top_routes": approx.approx_top_routes,
}
