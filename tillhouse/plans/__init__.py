"""The warehouse's refined and final layers, and the batch jobs that build them."""
