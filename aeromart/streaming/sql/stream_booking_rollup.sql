SELECT * FROM fare
