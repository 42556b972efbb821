"""File-to-file batch jobs and incremental jobs that update stored tables.

Each job validates its arguments and output path before reading any data. It returns
:data:`Counters`: for each input, the number of accepted lines and the number rejected per reason.
"""

Counters = dict[str, dict[str, int]]
