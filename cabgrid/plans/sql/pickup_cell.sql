-- Expression: the name of the cell of the pickup point.
least(floor((pickup_longitude + 74.916425778e0) / 0.005681556e0) + 1, 300)::int
|| '.' ||
least(floor((41.47718277793747e0 - pickup_latitude) / 0.0044915558749550845e0) + 1, 300)::int
