"""chargeatlas: Spark DataFrame jobs for charging-station and other point-of-interest maps.

The package turns a map's element feed or a point-of-interest extract into station tables,
derives installed power from free-text tags, selects stations in or near boundary regions and
aggregates them into rectangular and hexagonal grids.  Every operator is a function from
DataFrame (or Column) to DataFrame (or Column), so jobs compose into one lazy Spark plan.
"""

__version__ = "0.1.0"
