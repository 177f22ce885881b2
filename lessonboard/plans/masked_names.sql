SELECT student, masked FROM masks
