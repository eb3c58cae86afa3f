"""staylake: a Spark warehouse for short-term-rental listings and census demographics.

Raw monthly listing scrapes and static census / geography extracts are loaded
as text, typed and cleaned into silver tables, versioned as type-2 history,
modelled as a monthly star schema, summarised in monthly marts and related to
local demographics. Everything is a DataFrame-to-DataFrame operator built from
Spark SQL expressions, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
