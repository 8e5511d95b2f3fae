"""tillwright: retail point-of-sale drops to warehouse sales tables, on Spark.

Subpackages:

* ``sources``   - read raw drop line tables and decode GBK text with lineage.
* ``functions`` - Column expressions for fields, codes, times and prices.
* ``operators`` - cleaners, quarantines, joins, promotion and ledger logic.
* ``plans``     - jobs over a folder of tables: loads, audits and reports.
* ``streaming`` - continuous ingestion of drop lines.
"""

__version__ = "0.1.0"
