"""Reports implemented as DataFrame transformations, grouped by topic.

Parameter names identify a report's inputs: ``downloads`` and ``uploads`` are parsed tables (with the ``date``
and ``hour`` partition columns where needed), ``download_log`` and ``upload_log`` are raw logs, ``dump_lines``
is a text dump, ``domains`` is the service's domain list and ``networks`` is a table of IP address blocks.
"""
