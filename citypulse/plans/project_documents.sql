-- Projects as JSON documents.
SELECT project_key, to_json({'userName': user_name, 'userID': user_id, 'projectID': project_id, 'poi': poi})::VARCHAR AS data
FROM projects
