SELECT * EXCLUDE (newest) FROM $window_route_totals
