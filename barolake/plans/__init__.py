"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

Jobs that write also take a :class:`~barolake.weather.workspace.Workspace`; given none, they use a
fresh one in the shared checkpoint folder. A ``.sql`` file beside a job states the same result in
DuckDB's SQL, and the tests compare the two.
"""
