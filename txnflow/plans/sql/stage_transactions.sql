SELECT * FROM ({staged})
