"""Ready-made queries of the default study, each a function of a session and a data folder.

Queries that run a job let it write to a fresh place in the session's checkpoint folder and
return what it wrote. Beside each module, a ``_sql`` module states the same results in DuckDB SQL,
as an independent definition for the tests.
"""
