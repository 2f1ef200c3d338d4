"""Point-in-time features of a batch: device state, trends, offsets, curves and orders."""
