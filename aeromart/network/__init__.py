"""Graph analysis of the route network: hubs, connected components, reachability and flight connections."""
