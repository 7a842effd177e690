select * from {{box_office_mart}}
