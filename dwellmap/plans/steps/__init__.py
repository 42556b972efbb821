"""Steps of the file-based jobs exposed as reports, to inspect a step or run a job without text files."""
