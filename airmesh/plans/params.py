"""Default arguments of the registered jobs: the countries, airports and airline that the
route analyses ask about, and the limits of the bounded searches."""

# Countries of the two-country search: origin, destination.
ORIGIN_COUNTRY = "Ukraine"
DEST_COUNTRY = "Italy"

# Country whose departing routes are described in sentences.
SENTENCE_COUNTRY = "Canada"

# Airports of the route searches: source, target.
SOURCE_AIRPORT = "Churchill Airport"
TARGET_AIRPORT = "London Heathrow Airport"

# Airport ids looked up directly, and the country of the id-or-country lookup.
LOOKUP_AIRPORT_ID = 691
EDGE_SOURCE_ID = 2939
LOOKUP_COUNTRY = "Italy"

# Airline name counted among the listed airlines.
AIRLINE_NAME = "Airways International"

# Search bounds.
LONGEST_ROUTE_MAX_LEGS = 4
REACH_MAX_LEGS = 2

# PageRank: reset probability and tolerance.
PAGERANK_RESET = 0.15
PAGERANK_TOL = 1e-5

# Sizes of the top-k reports.
FIRST_AIRPORTS = 10
TOP_ROUTES = 10
PAGERANK_K = 3
ALTERNATIVE_ROUTES = 10
MISSING_ROUTES = 10
