SELECT plate_number FROM vehicles WHERE strlen(plate_number) > 5
