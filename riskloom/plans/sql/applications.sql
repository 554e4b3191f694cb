SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test
