"""DataFrame transformations that are independent of storage paths and chain with `DataFrame.transform`.

Trip inputs are either raw records, cleaned trips from `cleaning.kept_trips`,
or routed trips from `routes.routed_trips`.
"""
