"""Column functions: parsing, recodings, predicates and geodesic distances."""
