"""Feed loads, analyses and the runnable jobs built on them."""
