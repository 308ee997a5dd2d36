"""The jobs, one subpackage per stage of the platform.

A job takes a session and the folder of its input, and returns its result as a DataFrame. Jobs that store something
also take ``out_dir``; running one again with the same folder resumes or updates what is there. Beside each job lies
a ``.sql`` file that states the same result in plain DuckDB SQL, where SQL can state it.
"""
