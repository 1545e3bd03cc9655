"""DataFrame -> DataFrame operators of the station-flow workload."""
