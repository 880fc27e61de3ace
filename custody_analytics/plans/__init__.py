"""Ready-to-run queries. Each takes ``(spark, root)`` (``root`` holds the tenant's tables) and
returns one lazy DataFrame; optional keyword arguments override the report date and parameters.

The report date (``as_of``) defaults to the business date of the data: the day of the latest stored
custody snapshot, resolved inside the plan as a scalar subquery.
"""
