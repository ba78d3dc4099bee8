"""Predictive models built on the silver tables. Each is trained on an earlier period and evaluated on a later one."""
