-- A restart must be indistinguishable from an unbroken first run.
${lookup_discovery_run}
