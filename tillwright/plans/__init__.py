"""Jobs that read a folder of drop tables and compose the operators.

Every job takes ``(spark, root)`` first, where ``root`` is the folder holding
the line tables, dimension maps and run ledger, followed by optional keyword
parameters whose defaults cover all of the data.
"""
