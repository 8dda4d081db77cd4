"""DataFrame-to-DataFrame transformations that never access warehouse tables or depend on the current time."""
