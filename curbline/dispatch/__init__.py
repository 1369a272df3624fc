"""The dispatch service: records, rounds, claims, reservations and bookings."""
