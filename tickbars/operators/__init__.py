"""DataFrame -> DataFrame operators over ticks, bars, messages and accounts."""
