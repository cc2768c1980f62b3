SELECT route_rank, start_cell AS startcell, end_cell AS endcell, trips FROM $top_routes_coord
