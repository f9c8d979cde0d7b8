"""The shop's batch jobs, built from the sources, operators and sinks."""
