"""DataFrame-to-DataFrame operators. They compose with ``DataFrame.transform`` and expect a UTC session."""
