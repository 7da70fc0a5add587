"""Reports on labs, their bookings and their virtual machines."""
