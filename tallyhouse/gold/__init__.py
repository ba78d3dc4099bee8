"""The gold layer: business marts over the silver tables.

Every source is aggregated to the mart's grain before it is joined. This prevents join fan-out and
reduces a hot vendor, material or cost centre key to one row before the join's shuffle.
"""
