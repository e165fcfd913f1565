"""landframe: Spark DataFrame operators for regional land-use, population and access data.

The library works on tables of parcels, buildings, households, persons, jobs and
group-quarters residents, plus control totals, edit orders, zone skims and road links.
Every operator is a function from DataFrames to a DataFrame; nothing is collected to
the driver except scalars and k-by-k model statistics.

Subpackages:

* ``sources``   - table schemas, readers, snapshot and delimited-file I/O.
* ``functions`` - column helpers: keyed random numbers, safe arithmetic, binning.
* ``operators`` - the data work: cleaning, joins, reports, sampling, control matching,
  assignment, model fitting, networks and data checks.
* ``plans``     - ready-made jobs over a folder of tables, one per named report or step.
* ``llm``       - preparing web documents as training text.
"""

__all__ = ["sources", "functions", "operators", "plans"]
