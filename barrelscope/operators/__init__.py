"""Analytics as DataFrame -> DataFrame functions keyed by symbol or topic."""
