SELECT * FROM corrected_booking
